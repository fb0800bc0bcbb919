"""Predefined corpus queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

============== ==================================================================
``documents``  ``doc_id``, ``text``, ``lang``, ``source``
``labels``     ``doc_id``, ``quality`` (0/1), ``toxic`` (0/1), for a subset of documents
``benchmark``  ``item_id``, ``text``
``embeddings`` ``vec_id``, ``embedding``
``pages``      ``page_id``, ``url``, ``html``
============== ==================================================================

Each query applies one operator to a whole table and returns row-level results. Where the result can
be expressed in plain SQL, the equivalent DuckDB statement follows the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    substr,
    when,
)

from desklens.llm import (
    impact_search,
    language,
    licenses,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from desklens.llm.decontamination import BenchmarkWindows
from desklens.llm.mixing import SourceMix, assign_cyclic_weights
from desklens.llm.rows import text_column
from desklens.llm.sharding import ShardTree, assign_shards
from desklens.llm.url_filter import ALLOW, BLOCK, Rule
from desklens.sources.parquet import read_parallelized
from desklens.sources.scratch import create_scratch_folder
from desklens.sources.sized import materialize

NUM_SHARDS = 24

# Domain and path-prefix rules, which also match subdomains. These take precedence over keywords.
SITE_RULES = [
    Rule(ALLOW, "||com/", priority=1),
    Rule(BLOCK, "||example.com/en/", priority=1),
    Rule(ALLOW, "||www.example.com/en/", priority=1),
    Rule(BLOCK, "||net/es/", priority=1),
    Rule(BLOCK, "||net/fr/", priority=1),
]
# URL keywords that indicate a gambling, adult or spam page.
BLOCKED_WORDS = [
    "adult",
    "betting",
    "casino",
    "escort",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, parallelized for word-level text processing."""
    return read_parallelized(spark, f"{data_dir}/documents.parquet")


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """Train a classifier chain on the two available labels: ``junk`` (low quality), then ``toxic``."""
    categories = labels.select("doc_id", (col("quality") == 0).alias("junk"), "toxic")
    return toxicity.train_chain(docs, categories, ["junk", "toxic"])


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with cyclic weights 3, 1, 2, a 150% word budget and at most 2x upsampling."""
    weights = assign_cyclic_weights(docs, [3, 1, 2])
    return SourceMix(docs, weights, budget_ratio=1.5, max_repeats=2, closest=True)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group.

    Fingerprints use 3-word shingles. Groups are connected components at Hamming distance <= 3.
    """
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license, confirmed license families and unconfirmed finding count."""
    scanner = licenses.train_scanner(read(spark, data_dir, "documents"))
    scanned = licenses.scan_licenses(read_documents(spark, data_dir), scanner)
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scanned.select(
        "doc_id",
        "license",
        array_join(sort_array(array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        array_max(confirmed["probability"]).alias("probability"),
        array_max(confirmed["similarity"]).alias("similarity"),
        F.size(confirmed).alias("n_confirmed"),
        (F.size("findings") - F.size(confirmed)).alias("n_unconfirmed"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split.

    Documents with a null id belong to neither the training set nor the holdout set.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir)
    model = language.load_model(language.count_contexts(docs.where(~is_held_out)))
    return language.identify_languages(docs, model).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams and the items it matches."""
    windows = BenchmarkWindows(read(spark, data_dir, "benchmark"), window_words=13)
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return windows.mark(read_documents(spark, data_dir), min_percent=5).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = rf"""coalesce(
    regexp_extract_all({_LOWER_ASCII_SQL.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

CONTAMINATION_SQL = f"""
with docs as materialized (
    select row_number() over () as doc, doc_id, {_WORDS_SQL} as words from documents),
items as (select item_id, {_WORDS_SQL} as words, least(len(words), 13) as length from benchmark),
windows as (
    select distinct item_id, length, unnest([
        array_to_string(words[p : p + length - 1], ' ') for p in range(1, len(words) - length + 2)
    ]) as phrase
    from items where length > 0),
runs as (
    select doc, length, unnest(range(1, len(words) - length + 2)) as start, unnest([
        array_to_string(words[p : p + length - 1], ' ') for p in range(1, len(words) - length + 2)
    ]) as phrase
    from docs, (select distinct length from windows)),
hits as (
    select doc, count(distinct word) as n_hit, list(distinct item_id::varchar) as items
    from (
        select doc, item_id, unnest(range(start, start + length)) as word
        from runs join windows using (phrase, length))
    group by doc)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
    coalesce(list_count(items), 0) as n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) as items_sha256,
    coalesce(20 * n_hit >= len(words), false) as contaminated
from docs left join hits using (doc)
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th vector by inner product, quantizing to 1/64 steps."""
    vectors = impact_search.quantize(read(spark, data_dir, "embeddings"), scale=64)
    index = materialize(impact_search.build_index(vectors)).frame
    return impact_search.search(
        index, vectors.where(col("id") % 20 == 0), 20, exclude_own=True
    )


NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, [floor(64 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding))
select query.vec_id as query_id,
    (row_number() over (
        partition by query.vec_id, query.vector
        order by list_inner_product(query.vector, other.vector) desc, other.vec_id))::int as rank,
    other.vec_id, list_inner_product(query.vector, other.vector)::bigint as score
from (select distinct * from vectors where vec_id % 20 = 0) query
join vectors other on other.vec_id <> query.vec_id
qualify rank <= 20
"""


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the standard mix, with its source's target."""
    plan = build_standard_mix(read_documents(spark, data_dir)).plan()
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read the records back."""
    archive_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return warc.read_records(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_RECORDS_SQL = """
with payloads as (
    select page_id, coalesce(html, '') as payload, sha1(payload) as digest,
        row_number() over (partition by payload order by page_id desc nulls last) = 1 as holds_it,
        max(page_id) over (partition by payload) as holder
    from pages)
select page_id, strlen(payload) as payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::bigint >> (15 - n % 4 * 5)) % 32]
        for n in range(32)], '') as payload_digest,
    if(holds_it, 'response', 'revisit') as record_type,
    if(holds_it, null, holder) as refers_to
from payloads
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    chain = train_toxicity_chain(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), chain, reject=["toxic"]
    )
    return scored.select("doc_id", "toxic", "p_toxic", "p_junk")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after adding a 25th.

    Placement depends only on the id, so ``law`` is ``key``. 24 shards fill three regions, so the
    25th starts a fourth and receives its share without moving documents between existing shards.
    """
    docs = _with_digests(read(spark, data_dir, "documents"))
    sharded = assign_shards(docs, ShardTree.even(NUM_SHARDS))
    rebalanced_shard = ShardTree.even(NUM_SHARDS + 1).shard_of(col("doc_id"))
    strategy = lit("key").alias("law")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def _with_digests(docs: DataFrame) -> DataFrame:
    """Return each id, the byte size of text plus id, and the text's CRC32. Null counts as empty."""
    text = coalesce(text_column("text"), lit(""))
    size = octet_length(text).cast("long") + 8
    return docs.select("doc_id", size.alias("size"), crc32(text).alias("text_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by its longest matching site ``rule``, falling back to keywords."""
    keyword_rules = [
        Rule(BLOCK, f"<{word}>", ignore_case=True) for word in BLOCKED_WORDS
    ]
    rules = url_filter.create_rules_df(spark, [*SITE_RULES, *keyword_rules])
    verdicts = url_filter.judge_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    site_rule = when(col("pattern").startswith("||"), substr("pattern", lit(3)))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict"
    )


URL_VERDICTS_SQL = f"""
with urls as (
    select row_number() over () as page, page_id,
        {_LOWER_ASCII_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path,
        {_LOWER_ASCII_SQL.format("regexp_extract(coalesce(url, ''), '://([^#]*)', 1)")} as address
    from pages),
sites(verdict, site, section) as (values
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/'))
select page_id, host, path, site || section as rule,
    coalesce(verdict, if(
        list_has_any(regexp_extract_all(address, '[a-z0-9]+'), {BLOCKED_WORDS}),
        'block', 'allow')) as verdict
from urls left join sites on ends_with('.' || host, '.' || site) and starts_with(path, section)
qualify row_number() over (partition by page order by len(site || section) desc) = 1
"""
