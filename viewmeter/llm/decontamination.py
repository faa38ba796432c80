"""Detect benchmark contamination in training documents by winnowing. DataFrame functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram and keeps the minimum of each
``w`` consecutive hashes. The selection depends only on those ``w + k - 1`` words, so two texts that
share that many consecutive words are guaranteed to share a fingerprint. Each fingerprint match is
then expanded to the full benchmark windows around it, which are verified by exact comparison.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.documents import (
    document_key,
    let,
    text_or_empty,
    join_document_results,
)
from viewmeter.llm.work import stored
from viewmeter.operators.skew import lookup_join
from viewmeter.sources.scratch import release_materialized

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_ROW_OVERHEAD_BYTES = 100


def _tokenize() -> Column:
    # A per-character table lookup costs a fifth as much as a regex with several ranges.
    normalized = F.translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's sliding windows of ``window`` words, or the whole item if shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id",
            F.array_join(F.slice("words", "start", window), " ").alias("phrase"),
            F.least(F.size("words"), F.lit(window)).alias("length"),
        )
        .distinct()
    )


def winnow(df: DataFrame, ngram_size: int, min_match_length: int) -> DataFrame:
    """Explode each row into one per ``fingerprint`` of its ``words``, with the k-gram ``position``.

    Ties go to the rightmost hash. Rows with fewer than ``min_match_length`` words are dropped.
    """
    width = min_match_length - ngram_size + 1

    def hash_ngrams(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= min_match_length,
            F.sequence(F.lit(0), F.size(words) - ngram_size),
        )
        return F.transform(
            starts, lambda i: F.xxhash64(*(words[i + n] for n in range(ngram_size)))
        )

    start = F.col("first")
    min_hash = F.col("fingerprint")
    window_starts = F.when(
        F.isnotnull("hashes"), F.sequence(F.lit(0), F.size("hashes") - width)
    )
    window_hashes = [F.get("hashes", start + n) for n in range(width)]
    offset = F.coalesce(
        *(F.when(window_hashes[n] == min_hash, n) for n in reversed(range(width)))
    )
    # The selection changes when a minimum enters the window or the previous one leaves it.
    changed = (
        (start == 0)
        | (window_hashes[-1] == min_hash)
        | (F.get("hashes", start - 1) < min_hash)
    )
    # A filter would inline the minimum at every use, making the generated code too large for the
    # JVM to compile. Exploding zero or one position evaluates it only once.
    position = F.explode(F.when(changed, F.array(start + offset)))
    return (
        df.withColumn("hashes", let(F.col("words"), hash_ngrams))
        .withColumn("first", F.explode(window_starts))
        .withColumn(
            "fingerprint", F.least(*window_hashes) if width > 1 else window_hashes[0]
        )
        .select(*df.columns, "fingerprint", position.alias("position"))
    )


def _find_occurrences(
    docs: DataFrame,
    windows: DataFrame,
    ngram_size: int,
    length_range: tuple[int, int],
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Locate the distinct ``windows``, whose word counts lie in ``length_range``, in ``docs``."""
    min_length, max_length = length_range
    ngram_size = min(ngram_size, min_length)
    prefixes = windows.select(
        "length", F.slice(F.split("phrase", " "), 1, min_length).alias("words")
    )
    # A fingerprint has few distinct (position, length) pairs, however many windows share it.
    placements = (
        winnow(prefixes, ngram_size, min_length)
        .groupBy("fingerprint")
        .agg(F.collect_set(F.struct("position", "length")).alias("placements"))
    )
    context_start = F.greatest(F.col("position") - (min_length - ngram_size), F.lit(0))
    context = F.slice("words", context_start + 1, min_length - ngram_size + max_length)
    phrase = F.slice(
        "context", F.col("start") - context_start + 1, F.col("placement.length")
    )
    tokenized = docs.select(
        document_key().alias("document"), _tokenize().alias("words")
    )
    return (
        winnow(tokenized, ngram_size, min_length)
        .select("document", "fingerprint", "position", context.alias("context"))
        .transform(join_fn, placements, "fingerprint")
        .withColumn("placement", F.explode("placements"))
        .withColumn("start", F.col("position") - F.col("placement.position"))
        .filter("start >= 0")
        .select("document", "start", F.array_join(phrase, " ").alias("phrase"))
        .transform(join_fn, windows, "phrase")
    )


def _aggregate_hits(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate hits into ``hit_words`` and ``item_ids`` per ``document``.

    Phrases are deduplicated per document before they are joined to their benchmark items.
    """
    word_position = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    words = hits.select("document", word_position.alias("word"))
    phrases = hits.select("document", "phrase").distinct()
    items = lookup_join(phrases, windows, "phrase", "document", sample_from=hits)
    return (
        words.unionByName(items.select("document", "item_id"), allowMissingColumns=True)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _build_contamination_result(found: Column) -> Column:
    return F.struct(
        F.coalesce(found["hit_words"], F.array()).alias("hit_words"),
        F.coalesce(found["item_ids"], F.array()).alias("item_ids"),
        found.isNotNull().alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 5,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, ``n_words`` and ``hit_words`` positions.

    ``benchmark`` has ``item_id`` and ``text``. ASCII punctuation and case are ignored. A word is a
    hit if it is part of a match of ``window`` consecutive words of an item, or of an entire shorter
    item. ``ngram_size`` is the k of winnowing; it affects performance but never the result.

    Null and empty texts have no words and never match. An item with a null id produces hits but is
    omitted from ``item_ids``. Duplicate items count once, duplicate documents get the same result,
    and texts are never truncated. With an empty benchmark no document is contaminated.
    A null ``doc_id`` is treated like any other id, and empty input produces empty output.
    Other columns pass through unless overwritten by a result column of the same name.

    If the benchmark windows fit in ``max_broadcast_bytes``, they are broadcast and the search
    shuffles only the hits. Otherwise they are shuffle-joined with the corpus fingerprints, with
    hot fingerprints and phrases salted.
    """
    windows = stored(_build_benchmark_windows(benchmark, window))
    estimated_bytes, min_length = windows.agg(
        F.sum(F.octet_length("phrase") + _ROW_OVERHEAD_BYTES), F.min("length")
    ).first()

    def join_benchmark(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        if (estimated_bytes or 0) <= max_broadcast_bytes:
            return df.join(F.broadcast(lookup), key)
        return lookup_join(df, stored(lookup), key, "document")

    # Search short items separately: they need denser fingerprints, which would slow down the rest.
    length_ranges = [(window, window)]
    if min_length is not None and min_length < window:
        length_ranges.append((min_length, window - 1))
    phrases = stored(windows.select("phrase", "length").distinct())
    occurrences = (
        _find_occurrences(
            docs,
            phrases.filter(F.col("length").between(*bounds)),
            ngram_size,
            bounds,
            join_benchmark,
        )
        for bounds in length_ranges
    )
    hits = stored(reduce(DataFrame.union, occurrences))
    hits_by_document = stored(_aggregate_hits(hits, windows))
    release_materialized(windows, phrases, hits)
    docs_with_counts = docs.withColumn("n_words", F.size(_tokenize()).cast("long"))
    return join_document_results(
        docs_with_counts, hits_by_document, _build_contamination_result
    )
