"""Licence notice detection using only DataFrame functions.

A logistic regression over sparse word n-grams classifies each paragraph as a licence family or as
*unknown*, whose probability is calibrated on held-out examples. A prediction is confirmed when the paragraph
also contains most of a template of that family. The vocabulary comes from the built-in reference texts, which
bounds the size of the broadcast weights and templates. No text is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exp,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chalkline.llm.filters.licence_texts import (
    LICENCE_CLAUSES,
    STOP_WORDS,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    LICENCE_NAMES,
    OTHER_LICENCE_NAMES,
)
from chalkline.llm.sampling import hash_sample
from chalkline.llm.tasks import select_clean_texts
from chalkline.operators.keyed import join_lookup
from chalkline.workspace import materialize_table

UNKNOWN = "unknown"
FAMILIES = list(LICENCE_NAMES | LICENCE_CLAUSES)

# Maximum number of documents sampled for negative training examples, one paragraph each.
MAX_BACKGROUND_DOCS = 1000
MIN_PROBABILITY, MIN_SIMILARITY = 0.5, 0.7

# Each example is used intact and augmented with 10% word dropout. The last variant is held out.
_VARIANTS, _DROP_ONE_IN = 5, 10


@dataclass(frozen=True)
class LicenceModel:
    """Per-n-gram class weights (*unknown* first, then each family) and Platt scaling parameters for *unknown*."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    slope: float = 1.0
    shift: float = 0.0

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add the predicted ``family``, its ``probability`` and the log odds of unknown to rows with ``grams``.

        Rows with no in-vocabulary n-grams are unknown and are dropped.
        """
        entries = [
            {"gram": ngram, "weights": weights}
            for ngram, weights in self.weights.items()
        ]
        weights = _create_literal_df(
            paragraphs.sparkSession, entries, "gram string, weights array<double>"
        )
        unknown_logit, *family_logits = [
            F.sum(col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        # A plain explode would make Spark recompute the n-grams to filter out empty arrays.
        logits = (
            paragraphs.withColumn("gram", explode_outer("grams"))
            .distinct()
            .join(broadcast(weights), "gram")
            .groupBy(*paragraphs.columns)
            .agg(
                unknown_logit.alias("unknown"),
                array(*family_logits).alias("known"),
                greatest(*family_logits).alias("best"),
            )
        )
        sum_exp = aggregate(
            "known", lit(0.0), lambda acc, logit: acc + exp(logit - col("best"))
        )
        log_odds = (
            col("unknown") - col("best") - log(sum_exp)
        ) * self.slope + self.shift
        return logits.select(
            *paragraphs.columns,
            element_at(
                lit(FAMILIES), array_position("known", col("best")).cast("int")
            ).alias("family"),
            (1 / (1 + exp(log_odds)) / sum_exp).alias("probability"),
            log_odds.alias("unknown_odds"),
        )

    def paragraphs(self, docs: DataFrame, paragraph_break: str = "\n") -> DataFrame:
        """Classify each paragraph that contains at least one in-vocabulary n-gram.

        Returns ``doc_id``, the zero-based ``paragraph`` index, the predicted ``family``, its ``probability``,
        the ``similarity`` to that family's closest template and whether both meet their thresholds (``confirmed``).
        """
        exploded = posexplode(
            transform(split("text", paragraph_break), _tokenize)
        ).alias("paragraph", "words")
        tokenized = select_clean_texts(docs).select("doc_id", exploded)
        ngrams = tokenized.select(
            "doc_id",
            "paragraph",
            _extract_known_ngrams(list(self.weights)).alias("grams"),
        )
        templates = (
            _build_template_ngrams(docs.sparkSession)
            .groupBy("family")
            .agg(collect_list("grams").alias("templates"))
        )
        scored = self.classify(ngrams).join(broadcast(templates), "family", "left")
        scored = scored.select(
            "doc_id",
            "paragraph",
            "family",
            "probability",
            _max_template_similarity().alias("similarity"),
        )
        is_confirmed = (col("probability") >= MIN_PROBABILITY) & (
            col("similarity") >= MIN_SIMILARITY
        )
        return scored.withColumn("confirmed", is_confirmed)

    def scan(self, docs: DataFrame, paragraph_break: str = "\n") -> DataFrame:
        """Return each row's ``doc_id``, ``licence``, its ``probability`` and ``similarity``, and all ``families``.

        ``licence`` is the family of the most probable confirmed notice. A document without one, such as a null or
        empty text, is ``unknown`` with null scores. Rows sharing a ``doc_id``, including null, count as one document.
        """
        notice = when(col("confirmed"), struct("probability", "family", "similarity"))
        matches = self.paragraphs(docs, paragraph_break).groupBy("doc_id")
        matches = matches.agg(
            F.max(notice).alias("best"),
            sort_array(collect_set(notice["family"])).alias("families"),
        )
        return join_lookup(
            select_clean_texts(docs).select("doc_id"), matches, ["doc_id"]
        ).select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("licence"),
            "best.probability",
            "best.similarity",
            coalesce("families", array()).alias("families"),
        )


def train_licence_model(
    docs: DataFrame, max_background: int = MAX_BACKGROUND_DOCS
) -> LicenceModel:
    """Train on the built-in reference texts plus one paragraph from each of up to ``max_background`` documents."""
    synthetic = _build_synthetic_examples(docs.sparkSession)
    vocabulary = sorted(
        {
            ngram
            for row in synthetic.select(_extract_ngrams(col("words"))).collect()
            for ngram in row[0]
        }
    )

    def should_keep_word(word: Column, index: Column) -> Column:
        return (col("variant") == 0) | (
            xxhash64("number", "variant", index) % _DROP_ONE_IN != 0
        )

    variants = synthetic.withColumn(
        "variant", explode(sequence(lit(0), lit(_VARIANTS - 1)))
    )
    variants = variants.withColumn("words", F.filter("words", should_keep_word))
    variants = variants.select(
        "label", "variant", _extract_known_ngrams(vocabulary).alias("grams")
    )
    examples = variants.union(_sample_background(docs, vocabulary, max_background))
    examples = materialize_table(
        examples.withColumn("number", monotonically_increasing_id())
    ).coalesce(1)

    held_out = col("variant") == _VARIANTS - 1
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, tol=1e-4
    )
    fitted = estimator.fit(vectorizer.transform(examples.filter(~held_out)))
    weights = dict(zip(vocabulary, fitted.coefficientMatrix.toArray().T.tolist()))
    model = LicenceModel(weights, fitted.interceptVector.toArray().tolist())

    # Platt scaling: fit a second regression that predicts the unknown class from the model's log odds.
    scored = model.classify(examples.filter(held_out)).select(
        (col("label") == 0).cast("int").alias("label"),
        array_to_vector(array("unknown_odds")).alias("features"),
    )
    calibrator = LogisticRegression(regParam=1e-3).fit(scored)
    return replace(
        model, slope=float(calibrator.coefficients[0]), shift=calibrator.intercept
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[a-z0-9À-ɏ]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""

    def make_bigram(first: Column, second: Column) -> Column:
        return when(
            ~(first.isin(STOP_WORDS) & second.isin(STOP_WORDS)),
            concat(first, lit(" "), second),
        )

    bigrams = array_compact(
        zip_with(words, F.slice(words, 2, size(words)), make_bigram)
    )
    return array_union(F.filter(words, lambda word: ~word.isin(STOP_WORDS)), bigrams)


def _extract_known_ngrams(vocabulary: Sequence[str]) -> Column:
    """Return the n-grams of the ``words`` column that are in ``vocabulary``.

    Every known bigram contains a known unigram, so bigrams are generated only around those.
    """
    known_words = ", ".join(f"'{ngram}'" for ngram in vocabulary if " " not in ngram)
    known_ngrams = ", ".join(f"'{ngram}'" for ngram in vocabulary)
    word_ngrams = "array(word, get(words, at - 1) || ' ' || word, word || ' ' || get(words, at + 1))"
    candidates = f"flatten(array_compact(transform(words, (word, at) -> if(word IN ({known_words}), {word_ngrams}, NULL))))"
    return expr(
        f"array_distinct(filter({candidates}, gram -> gram IN ({known_ngrams})))"
    )


def _max_template_similarity() -> Column:
    """Return the maximum containment over ``templates``: the fraction of a template's n-grams found in ``grams``."""
    scores = transform(
        "templates",
        lambda template: size(array_intersect(template, "grams")) / size(template),
    )
    return array_max(scores)


def _build_template_ngrams(spark: SparkSession) -> DataFrame:
    entries = [
        {"family": family, "text": text}
        for table in (LICENCE_NAMES, LICENCE_CLAUSES)
        for family in table
        for text in table[family]
    ]
    tokenized = _create_literal_df(
        spark, entries, "family string, text string"
    ).withColumn("words", _tokenize(col("text")))
    return tokenized.select("family", _extract_ngrams(col("words")).alias("grams"))


def _build_synthetic_examples(spark: SparkSession) -> DataFrame:
    """Build labelled examples: each licence name in each notice template, and each full sentence once per template."""
    names, sentences, labelled = (
        {UNKNOWN: OTHER_LICENCE_NAMES} | LICENCE_NAMES,
        {UNKNOWN: HARD_NEGATIVES} | LICENCE_CLAUSES,
        [],
    )
    for label, family in enumerate([UNKNOWN, *FAMILIES]):
        for template in NOTICE_TEMPLATES:
            texts = [
                *map(template.format, names.get(family, ())),
                *sentences.get(family, ()),
            ]
            labelled += [(label, text) for text in texts]
    entries = [
        {"number": index, "label": label, "text": text}
        for index, (label, text) in enumerate(labelled)
    ]
    examples = _create_literal_df(spark, entries, "number int, label int, text string")
    return examples.withColumn("words", _tokenize(col("text")))


def _sample_background(
    docs: DataFrame, vocabulary: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample corpus paragraphs that match no template, as examples of the unknown class."""
    sample_hash = col("lot")
    paragraphs = split("text", "\n")
    sample = hash_sample(select_clean_texts(docs), "doc_id", max_rows)
    sample = sample.withColumn(
        "words",
        _tokenize(get(paragraphs, pmod(sample_hash, size(paragraphs)).cast("int"))),
    )
    templates = (
        _build_template_ngrams(docs.sparkSession).agg(collect_list("grams")).scalar()
    )
    sample = sample.withColumns(
        {"grams": _extract_known_ngrams(vocabulary), "templates": templates}
    )
    variant = pmod(F.hash("doc_id"), lit(_VARIANTS))
    return sample.filter(_max_template_similarity() < MIN_SIMILARITY).select(
        lit(0), variant, "grams"
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed rows as a literal in the query plan; ``createDataFrame`` would need Python workers to deserialize them."""
    literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))
