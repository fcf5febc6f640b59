"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kolcz et al. 2004).

Terms that nearly every document has, or nearly none, say little about what a document is, so only
those in a band of inverse document frequency count. A text's distinct terms in that lexicon are
sorted and hashed. One changed term would change that hash, so random subsets of the lexicon are
hashed as well: the smaller a subset, the larger the edit that its hash survives.

Everything is a built-in expression. Texts are never shuffled, only hashes of their terms.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hyetal.llm.tables import sanitize_text, materialize_with_count
from hyetal.operators.joins import lookup_join

# ln(documents / documents with the term): terms in at most a fifth and at least 1 in 2,000.
# So however large the corpus, the lexicon has at most 2,000 times the terms of an average document.
IDF_BAND = (math.log(5), math.log(2000))
# The share of the lexicon in each subset: all of it, then three each of a half down to 1/256.
SUBSET_FRACTIONS = (1.0, *(0.5**halvings for halvings in range(1, 9) for _ in range(3)))
# With fewer lexicon terms than this, unrelated texts would get the same hashes.
MIN_TERMS = 5

_HASH_RANGE = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """A table with the hash of each ``term`` that counts, and its number of rows."""

    terms: DataFrame
    size: int


def hash_terms(text: Column | str) -> Column:
    """The hashes of a text's distinct terms, which are lower-case runs of letters and digits."""
    words = split(lower(sanitize_text(text)), r"[^\p{L}\p{M}\p{N}]+")
    return array_remove(
        array_distinct(transform(words, lambda w: xxhash64(w))), _empty_term_hash()
    )


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """The terms whose inverse document frequency lies in the band, ends included.

    Every row of ``docs`` counts as a document, repeated or empty.
    """
    frequencies = (
        docs.select(explode(hash_terms("text")).alias("term")).groupBy("term").count()
    )
    idf = log(lit(docs.count()) / col("count"))
    return Lexicon(
        *materialize_with_count(
            frequencies.filter(idf.between(*idf_band)).select("term")
        )
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    key: Sequence[str] = ("doc_id",),
    shares: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """The ``key`` columns and a ``fingerprint``: a hash per subset, joined by ``-``.

    A subset with none of the text's terms leaves its place empty. A text with fewer than
    ``min_terms`` lexicon terms, such as an empty one, has only the hash of all its terms. Rows
    with the same key, null or not, and the same terms give one row.
    """
    names = [f"key_{number}" for number in range(len(key))]
    texts = docs.select(*key, hash_terms("text")).toDF(*names, "terms")
    terms = texts.withColumn("all_terms", xxhash64(sort_array("terms"))).select(
        *names, "all_terms", posexplode_outer("terms").alias("position", "term")
    )
    # Half the bits tell the terms of one text apart, and halve what is shuffled.
    coded = lexicon.terms.select("term", F.hash("term").alias("code"))
    kept = (
        lookup_join(
            terms, coded, ["term"], spread_by=xxhash64(*names), count=lexicon.size
        )
        .filter("code IS NOT NULL OR coalesce(position, 0) = 0")
        .groupBy(*names, "all_terms")
        .agg(sort_array(array_distinct(collect_list("code"))).alias("codes"))
    )
    subsets = array(
        *[_sample_term_codes(seed, share) for seed, share in enumerate(shares)]
    )
    hashes = transform(
        subsets, lambda codes: when(F.size(codes) > 0, _to_hex(xxhash64(codes)))
    )
    joined = when(F.size("codes") >= min_terms, array_join(hashes, "-", ""))
    return kept.select(*names, joined.otherwise(_to_hex(col("all_terms")))).toDF(
        *key, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Of the subsets that either fingerprint has a hash for, the share in which they agree.

    It is 1 for equal fingerprints and near 0 for unrelated texts, but is no Jaccard similarity.
    """
    agreements = zip_with(
        split(left, "-"),
        split(right, "-"),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    compared = array_compact(agreements)
    share = try_divide(F.size(array_remove(compared, False)), F.size(compared))
    return when(left == right, 1.0).when(left != right, coalesce(share, lit(0.0)))


def _sample_term_codes(seed: int, share: float) -> Column:
    """The codes that a randomised lexicon keeps. Each term's lot depends on it and the seed."""
    bound = round(share * _HASH_RANGE)
    return F.filter(
        "codes",
        lambda code: F.hash(code, lit(seed)).bitwiseAND(_HASH_RANGE - 1) < bound,
    )


def _empty_term_hash() -> Column:
    return xxhash64(lit(""))


def _to_hex(number: Column) -> Column:
    return lower(lpad(F.hex(number), 16, "0"))
