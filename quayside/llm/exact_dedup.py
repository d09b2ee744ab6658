"""Exact deduplication using content-defined chunking. Runs entirely in the JVM.

Each text is split at content-defined word boundaries, and each distinct chunk gets an id. A text's
recipe is its ordered list of chunk ids, about 1% of its size. Two texts are equal if and only if
their recipes are. Only chunks with a repeated digest are shuffled for a byte-level comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from quayside.frames import with_column_evaluated_once
from quayside.llm.corpus import (
    Stage,
    select_id_and_text,
    kept_rows,
    dedup_sort_key,
    materialize,
    staging,
)
from quayside.operators.joins import lookup_join

# Matches any whitespace run except a single space, which is by far the most common and needs no
# replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_MAX_CHUNK_FACTOR = 8


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def find_exact_copies(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **chunking,
) -> DataFrame:
    """Group documents whose texts are equal after :func:`normalize_whitespace`.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept`` and the hash columns from :func:`build_chunk_recipes`, which receives
    the ``chunking`` options.

    Null texts are treated as empty. Exactly one row per group is kept, even with duplicate ids, and
    null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    recipes = build_chunk_recipes(
        documents, id_column=id_column, text_column=text_column, **chunking
    )
    duplicate_groups = materialize(
        recipes.groupBy("recipe")
        .agg(F.min(dedup_sort_key()).alias("senior"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    canonical_key = coalesce("senior", dedup_sort_key())
    return lookup_join(recipes, duplicate_groups, ["recipe"], "left").select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical_key["row"] == col("row")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **chunking,
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_copies`, with all columns unchanged."""
    dedup_results = find_exact_copies(
        documents, id_column=id_column, text_column=text_column, **chunking
    )
    return kept_rows(documents, dedup_results, id_column, text_column)


def build_chunk_recipes(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_words: int = 256,
    digest_bits: int = 64,
) -> DataFrame:
    """Build the ``recipe`` of each normalized text, using chunks averaging ``chunk_words`` words.

    A chunk id consists of a ``digest`` of ``digest_bits`` bits and a ``variant`` that resolves
    digest collisions. Also returns ``row`` (a unique row id), ``doc_id``, ``text_sha256`` (of the
    normalized text) and ``text_hash`` (the ``xxhash64`` of the original text).
    """
    if chunk_words < 1 or not 1 <= digest_bits <= 64:
        raise ValueError(
            "chunk_words must be positive, and digest_bits between 1 and 64"
        )
    texts = select_id_and_text(documents, id_column, text_column)
    with staging(documents.sparkSession) as stage:
        chunked = stage(_split_into_chunks(texts, chunk_words, digest_bits))
        collision_variants = stage(_resolve_digest_collisions(chunked, stage))

        def build_chunk_id(digest: Column, position: Column) -> Column:
            variant = coalesce(try_element_at("variants", position), lit(0))
            return struct(digest.alias("digest"), variant.alias("variant"))

        resolved = lookup_join(
            chunked.drop("chunks"), collision_variants, ["row"], "left"
        )
        recipe = transform("digests", build_chunk_id).alias("recipe")
        return materialize(
            resolved.select("row", "doc_id", "text_sha256", "text_hash", recipe)
        )


def _split_into_chunks(
    texts: DataFrame, chunk_words: int, digest_bits: int
) -> DataFrame:
    """Split texts at boundaries chosen by hashing adjacent words, capping the chunk length."""
    words = col("words")
    max_chunk_words = _MAX_CHUNK_FACTOR * chunk_words

    def is_boundary(position: Column) -> Column:
        return F.hash(get(words, position - 1), get(words, position)) % chunk_words == 0

    def map_ranges(starts_column: str, func) -> Column:
        ends = array_append(F.slice(starts_column, 2, size(starts_column)), size(words))
        return zip_with(starts_column, ends, func)

    # Avoid slice(): inside a lambda, it would copy the entire word array for each chunk.
    def build_chunk(start: Column, end: Column) -> Column:
        return array_join(
            transform(sequence(start, end - 1), lambda i: get(words, i)), " "
        )

    positions = sequence(lit(0), size(words) - 1)
    derived_columns = {
        "plain": normalize_whitespace("text"),
        "words": split("plain", " "),
        "cuts": array_union(array(lit(0)), F.filter(positions, is_boundary)),
        "starts": flatten(
            map_ranges(
                "cuts",
                lambda start, end: sequence(start, end - 1, lit(max_chunk_words)),
            )
        ),
        "chunks": map_ranges("starts", build_chunk),
    }
    for name, expr in derived_columns.items():
        texts = with_column_evaluated_once(texts, name, expr)
    digests = transform(
        "chunks", lambda c: shiftrightunsigned(xxhash64(c), 64 - digest_bits)
    )
    return texts.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        sha2("plain", 256).alias("text_sha256"),
        xxhash64("text").alias("text_hash"),
        digests.alias("digests"),
        "chunks",
    )


def _resolve_digest_collisions(chunked: DataFrame, stage: Stage) -> DataFrame:
    """Return a map from chunk position to variant for each row with a digest collision."""

    def find_repeated_digests(df: DataFrame) -> DataFrame:
        return stage(
            df.groupBy("digest").count().where(col("count") > 1).select("digest")
        )

    chunks = chunked.select("row", posexplode(arrays_zip("digests", "chunks")))
    chunks = chunks.select("row", "pos", "col.*").toDF(
        "row", "place", "digest", "chunk"
    )
    repeated_digests = find_repeated_digests(
        chunked.select(explode("digests").alias("digest"))
    )
    candidates = lookup_join(
        chunks.select("digest", "chunk"), repeated_digests, ["digest"], "left_semi"
    )
    collisions = find_repeated_digests(candidates.distinct())

    chunks = (
        chunks.limit(0)
        if collisions.isEmpty()
        else lookup_join(chunks, collisions, ["digest"])
    )
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = (
        chunks.select("digest", "chunk").distinct().withColumn("variant", variant)
    )
    entries = collect_list(struct("place", "variant"))
    resolved = lookup_join(chunks, variants, ["digest", "chunk"])
    return resolved.groupBy("row").agg(map_from_entries(entries).alias("variants"))
