"""Document fingerprints by consistent weighted sampling.

A text is its set of space-separated terms, each weighted by how often it occurs. For
every sample, a term's hash seeds two gamma draws and one uniform draw; these turn the
term's weight into a level and a cost, and the term with the least cost is the
sample, together with its level. Two texts agree on a sample with a probability equal
to their generalised Jaccard similarity: shared weight over total weight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
#: Low bits of a sample that name the chosen term and level; the cost lies above them.
NAME_BITS = 19


def _uniform(bits: Column, shift: int, width: int) -> Column:
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def _sample(term: Column, log_weight: Column, k: int) -> Column:
    """Cost and name of a term for sample ``k`` as one long; the least wins."""
    one, two = F.xxhash64(term, F.lit(2 * k)), F.xxhash64(term, F.lit(2 * k + 1))
    r = -F.log(_uniform(one, 0, 32) * _uniform(one, 32, 32))
    log_c = F.log(-F.log(_uniform(two, 0, 22) * _uniform(two, 22, 21)))
    beta = _uniform(two, 43, 21)
    level = F.floor(log_weight / r + beta)
    cost = log_c - r * (level - beta + 1)
    name = F.xxhash64(term, level).bitwiseAND(F.lit((1 << NAME_BITS) - 1))
    # Costs lie well between -128 and 128 for any weight below e^60.
    return F.shiftleft(((cost + 128.0) * float(1 << 36)).cast("long"), NAME_BITS).bitwiseOR(name)


def fingerprints(texts: DataFrame, by: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Return the ``by`` columns and ``samples``, an array of numbers, for each text.

    Rows that agree in all ``by`` columns count as one text. If ``texts`` is already
    partitioned by some of them, nothing is shuffled. Null and empty texts have one
    empty term, so they are like each other and nothing else.
    """
    terms = texts.select(*by, F.explode(F.split(F.coalesce(text, F.lit("")), " ")).alias("term"))
    counted = terms.select(*by, F.xxhash64("term").alias("term")).groupBy(*by, "term").agg(F.count("*").alias("n"))
    weighted = counted.select(*by, "term", F.log("n").alias("log_weight"))
    least = weighted.groupBy(*by).agg(
        *(F.min(_sample(F.col("term"), F.col("log_weight"), k)).alias(f"s{k}") for k in range(samples))
    )
    names = [F.col(f"s{k}").bitwiseAND(F.lit((1 << NAME_BITS) - 1)).cast("int") for k in range(samples)]
    return least.select(*by, F.array(*names).alias("samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits of fixed width."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), -(-NAME_BITS // 4), "0")), ""))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples, from 0 to 1: an estimate of the generalised Jaccard similarity."""
    return reduce(lambda x, y: x + y, ((a[k] == b[k]).cast("int") for k in range(samples))) / float(samples)
