"""Operations on a document's array of tokens."""

from collections.abc import Sequence

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from tallymill.functions.generators import eval_once

# Common English words that carry little information.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for from had has have he i in is it not of on or she that the this to was were with"
).split()


def remove_stop_words(
    documents: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Remove stop words case-insensitively, replacing ``tokens`` with the ``kept`` tokens and a ``removed`` count."""
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="kept", stopWords=list(stop_words), locale="en"
    )
    return (
        remover.transform(documents)
        .withColumn("removed", size("tokens") - size("kept"))
        .drop("tokens")
    )


def to_ngrams(documents: DataFrame, n: int, output_col: str) -> DataFrame:
    """Replace ``tokens`` with an array of space-joined n-grams in document order."""
    return (
        NGram(n=n, inputCol="tokens", outputCol=output_col)
        .transform(documents)
        .drop("tokens")
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``term`` with its ``term_count``.

    Counts are computed by run-length encoding the sorted tokens, which avoids a shuffle.
    """
    sorted_tokens = col("ordered")
    run_ends = col("ends")
    run_index = col("run")
    run_ends_expr = array_compact(
        transform(
            sorted_tokens,
            lambda term, i: when(~term.eqNullSafe(get(sorted_tokens, i + 1)), i),
        )
    )
    previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
    return (
        documents.withColumn("ordered", eval_once(sort_array("tokens")))
        .withColumn("ends", eval_once(run_ends_expr))
        .select("*", posexplode(run_ends).alias("run", "end"))
        .select(
            *documents.drop("tokens").columns,
            sorted_tokens[col("end")].alias("term"),
            (col("end") - previous_end).cast("bigint").alias("term_count"),
        )
    )
