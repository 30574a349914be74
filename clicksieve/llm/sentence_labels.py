"""Derive sentence-level toxicity labels from document-level labels.

Every sentence in a clean text is clean, but so are most sentences in a toxic text. A sentence in a toxic text is
labelled toxic only if it contains a *cue*: a word whose stem is far more frequent in toxic texts than in clean ones.
The remaining sentences stay unlabelled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null
from clicksieve.llm.frames import bounded_sample, materialize_step
from clicksieve.llm.toxicity import distinct_words
from clicksieve.operators.joins import join_lookup, union_rows

# A cue is at least MIN_RATIO times more frequent in toxic texts. A strong cue has a log-likelihood gain of at least 12.
MIN_RATIO = 12.0
STRONG_CUE_THRESHOLD = 12.0

_SENTENCE_END = r"(?<=\w\w[.!?])\s+|\n"
_STEM_LENGTHS = range(5, 9)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 4000, seed: int = 42
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a stratified sample of at most ``max_per_class`` labels per class.

    Labels other than 0 and 1 are ignored. Sampling the labels first bounds their size, so they can be broadcast to
    avoid shuffling the texts.
    """
    labels_by_class = (
        labels.filter(F.col("toxic").cast("int") == label) for label in (0, 1)
    )
    sample = union_rows(
        bounded_sample(df, ["doc_id", "toxic"], max_per_class, seed)
        for df in labels_by_class
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return labelled.select("text", F.col("toxic").cast("boolean"))


def label_sentences(texts: DataFrame) -> DataFrame:
    """Return ``sentence``, ``toxic`` and ``cue`` from (``text``, ``toxic``) rows. A text may be a single sentence.

    The first pass labels texts with strong cues. The second recomputes cues on the remaining toxic texts, where rarer
    toxic terms are easier to detect. Sentences are deduplicated across texts and are clean if any clean text has them.
    """
    sentences = materialize_step(
        texts.filter(F.col("toxic").isNotNull())
        .select(F.xxhash64("text").alias("text_id"), "toxic", "text")
        .select(
            "text_id",
            "toxic",
            F.explode(F.split("text", _SENTENCE_END)).alias("sentence"),
        )
        .groupBy("sentence")
        .agg(F.min(F.struct("toxic", "text_id")).alias("owner"))
        .select("sentence", "owner.*", distinct_words("sentence").alias("words"))
    )
    vocabulary = F.array_distinct(F.flatten(F.collect_list("words")))
    stemmed = materialize_step(
        sentences.groupBy("text_id", "toxic")
        .agg(vocabulary.alias("words"), F.count("*").alias("sentences"))
        .withColumn(
            "stems", F.array_distinct(F.flatten(F.transform("words", _extract_stems)))
        )
        .drop("words")
    )
    clean_texts = stemmed.filter(~F.col("toxic"))
    toxic_texts = stemmed.filter("toxic")
    clean_counts = materialize_step(_count_texts_per_stem(clean_texts, "in_clean"))
    clean_total = clean_texts.count()
    candidates = sentences.filter("toxic").withColumn(
        "sentence_id", F.xxhash64("sentence")
    )

    strength = F.col("strength")
    max_strength = F.col("strongest")
    is_strong = (strength >= STRONG_CUE_THRESHOLD) & (strength >= max_strength / 4)
    strong_cues = materialize_step(
        _find_cues(toxic_texts, clean_counts, clean_total).filter(
            strength >= STRONG_CUE_THRESHOLD
        )
    )
    strong_matches = materialize_step(
        _with_strongest_cue(candidates, strong_cues).filter(is_strong)
    )

    unmatched_texts = materialize_step(
        toxic_texts.join(strong_matches, "text_id", "left_anti")
    )
    is_top_candidate = (strength == max_strength) & (
        (F.col("in_toxic") > 1) | (F.col("sentences") == 1)
    )
    fallback_matches = _with_strongest_cue(
        candidates.join(unmatched_texts, "text_id", "left_semi"),
        _find_cues(unmatched_texts, clean_counts, clean_total),
    )
    fallback_matches = fallback_matches.join(unmatched_texts, "text_id").filter(
        is_strong | is_top_candidate
    )

    cues = union_rows(
        df.select("sentence_id", "cue") for df in (strong_matches, fallback_matches)
    )
    positives = candidates.join(cues, "sentence_id").select("sentence", "toxic", "cue")
    negatives = sentences.filter(~F.col("toxic")).select("sentence", "toxic")
    return materialize_step(positives.unionByName(negatives, allowMissingColumns=True))


def _extract_stems(word: Column) -> Column:
    return F.array_distinct(
        F.array(
            *(F.concat(word, F.lit(" ")).substr(1, length) for length in _STEM_LENGTHS)
        )
    )


def _count_texts_per_stem(stemmed: DataFrame, count_column: str) -> DataFrame:
    return (
        stemmed.select(F.explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(F.count("*").alias(count_column))
    )


def _find_cues(
    toxic_texts: DataFrame, clean_counts: DataFrame, clean_total: int
) -> DataFrame:
    """Find cue stems in ``toxic_texts``.

    ``strength`` is the log-likelihood gain from using the stem's own toxicity rate instead of the base rate.
    """
    toxic_total = toxic_texts.count()
    toxic_count = F.col("in_toxic")
    clean_count = fill_null("in_clean", 0)

    def compute_gain(count: Column, total: int) -> Column:
        expected = (toxic_count + clean_count) * (
            total / max(toxic_total + clean_total, 1)
        )
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0)

    return (
        _count_texts_per_stem(toxic_texts, "in_toxic")
        .join(clean_counts, "stem", "left")
        .filter(toxic_count * clean_total >= MIN_RATIO * toxic_total * clean_count)
        .select(
            "stem",
            "in_toxic",
            (
                compute_gain(toxic_count, toxic_total)
                + compute_gain(clean_count, clean_total)
            ).alias("strength"),
        )
    )


def _with_strongest_cue(sentences: DataFrame, cues: DataFrame) -> DataFrame:
    """Return each sentence's strongest ``cue``, with the maximum cue strength in its text as ``strongest``."""
    words = sentences.select("text_id", "sentence_id", F.explode("words").alias("cue"))
    return (
        join_lookup(
            words.withColumn("stem", F.explode(_extract_stems(F.col("cue")))),
            cues,
            ["stem"],
            "inner",
        )
        .groupBy("text_id", "sentence_id")
        .agg(
            F.max(F.struct("strength", F.length("cue"), "cue", "in_toxic")).alias(
                "best"
            )
        )
        .select("text_id", "sentence_id", "best.strength", "best.cue", "best.in_toxic")
        .withColumn("strongest", F.max("strength").over(Window.partitionBy("text_id")))
    )
