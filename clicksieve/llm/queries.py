"""Predefined corpus queries. Each takes a Spark session and a data directory and applies one operator to a full table.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import personal_data, secret_scan
from clicksieve.llm.decontamination import find_contamination
from clicksieve.llm.frames import read_corpus_table, materialize_step
from clicksieve.llm.line_dedup import remove_repeated_lines
from clicksieve.llm.mixing import assign_round_robin_weights, plan_mix
from clicksieve.llm.neighbours import build_index
from clicksieve.llm.sentence_labels import label_sentences, sample_labelled_texts
from clicksieve.llm.simhash import find_near_duplicates
from clicksieve.llm.spans import count_spans, format_spans
from clicksieve.llm.substring_dedup import remove_repeated_substrings
from clicksieve.llm.toxicity import ToxicityModel, fit_toxicity_model
from clicksieve.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, url_path
from clicksieve.operators.joins import join_lookup

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2.0
QUERY_SAMPLE_INTERVAL = 100
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen paragraphs and passages, returning each document's text and removal counts."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    removed_paragraphs = F.size("removals").cast("long").alias("removed_paragraphs")
    return deduplicated.select(
        "doc_id", "text", "removed_words", removed_paragraphs, "shares_text"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sequences of lines, returning each document's text and removal counts."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_chunks")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    grouped = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with round-robin source weights of 5, 2, 1, a 150% word budget and at most two copies per document."""
    return plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_REPEATS,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    plan = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: rule match counts by kind, and all spans including discovered ones."""
    annotated = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _build_span_report(annotated, personal_data.RULES)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: rule match counts by kind, and all spans including random-looking tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(secret_scan.label_tokens(docs))
    return _build_span_report(secret_scan.find_secrets(docs, model), secret_scan.RULES)


def _build_span_report(annotated: DataFrame, kinds: Iterable[str]) -> DataFrame:
    return annotated.select(
        "doc_id",
        *(count_spans("rule_spans", kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT is_item, id,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
               ) AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    ),
    windows AS (
        SELECT id AS item_id, least(len(words), 10) AS width, array_to_string(words[start : start + 9], ' ') AS phrase
        FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start)
        WHERE is_item AND len(words) > 0
    ),
    runs AS (
        SELECT id, start,
               list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts WHERE NOT is_item)
    ),
    hits AS (
        SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::TEXT))) AS items
        FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place
              FROM (SELECT id, start, width, array_to_string(run[:width], ' ') AS phrase
                    FROM runs, (SELECT DISTINCT width FROM windows))
              JOIN windows USING (width, phrase))
        GROUP BY id
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (id)
    WHERE NOT is_item
"""


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matching items."""
    overlap = find_contamination(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def is_held_out() -> Column:
    """Return true for the 20% of document ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the labels that are not held out."""
    return fit_toxicity_model(
        label_sentences(sample_labelled_texts(docs, labels.filter(~is_held_out())))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its most toxic word, and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_toxicity(docs, read_corpus_table(spark, data_dir, "labels")).predict(
        docs
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "worst_word"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and return the ten nearest neighbours of every hundredth id, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=10
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule, falling back to its path template.

    The last number in a page's path is its document id. The page is labelled bad if that document is labelled toxic or
    low quality, and is unlabelled if the document has no label.
    """
    doc_id = F.try_element_at(
        F.regexp_extract_all(url_path("url"), F.lit("[0-9]+"), 0), F.lit(-1)
    ).try_cast("long")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    classified = filter_urls(
        materialize_step(join_lookup(pages, labels, ["doc_id"])),
        F.col("is_bad"),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
