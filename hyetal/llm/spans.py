"""Extract multiple substrings from a text column using built-in expressions.

Spark locates a substring by counting code points from the start, so extracting many spans from a
long text would take quadratic time. Instead, the text is split into chunks once, and each span
reads only the chunks it overlaps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    floor,
    lit,
    regexp_extract_all,
    substring,
    transform,
    zip_with,
)

CHUNK_LENGTH = 512


def substrings(text: Column | str, starts: Column, ends: Column) -> Column:
    """Extract each ``[start, end)`` span of ``text``, using zero-based code point offsets.

    Spans may overlap and be in any order. Ranges past the end of the text are empty, and null text
    yields null for every span.
    """

    def extract_from_chunks(chunks: Column) -> Column:
        def extract_span(start: Column, end: Column) -> Column:
            first = floor(start / CHUNK_LENGTH)
            last = floor(end / CHUNK_LENGTH)
            chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(chunk_text, start % CHUNK_LENGTH + 1, end - start)

        return zip_with(starts, ends, extract_span)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_LENGTH}}}"), 0)
    # Bind the chunks to a lambda argument so they are evaluated once rather than per span.
    return transform(array(chunks), extract_from_chunks)[0]
