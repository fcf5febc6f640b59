"""Entry point for ``python -m hyetal`` and ``spark-submit``."""

import sys

from hyetal.cli import main

if __name__ == "__main__":
    sys.exit(main())
