"""Detect license notices by classifying paragraphs and confirming predictions against templates."""

from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from provider_atlas.llm import license_notices
from provider_atlas.llm.frames import (
    bounded_sample,
    nested_literal,
    create_literal_df,
    let,
    deduplicate_by_id,
    stage,
    sanitize_text,
)
from provider_atlas.llm.license_notices import UNKNOWN

FAMILIES = [
    UNKNOWN,
    *sorted(license_notices.LICENSE_NAMES | license_notices.NOTICE_SENTENCES),
]
# A paragraph ends at a blank line, or with a line that ends a sentence.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
# Ignored because notices include them inconsistently.
STOP_WORDS = """
    a an and are as at be by for from in is it of on or terms that the this to was with
""".split()

_TEMPERATURES = [0.4, 0.5, 0.6, 0.8, 1.0, 1.25, 1.6, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


def find_notices(
    docs: DataFrame, min_similarity: float = 0.85, max_corpus_examples: int = 1_000
) -> DataFrame:
    """Return the paragraphs classified into a license family other than `unknown`.

    Output columns are `doc_id`, `paragraph` (zero-based), `family`, the calibrated `probability`,
    `similarity` (the highest fraction of a template's n-grams found in the paragraph, across the
    family's templates) and `confirmed` (whether it reaches `min_similarity`). Each paragraph is
    assigned one family, with ties broken by name.

    The classifier is trained on synthetic notices, plus up to `max_corpus_examples` paragraphs from
    `docs` that match no template as extra negatives. Null and empty texts yield no notices.
    Rows with a null ID are dropped, rows are deduplicated by ID, and other columns are ignored.
    """
    spark = docs.sparkSession
    synthetic, templates = (
        create_literal_df(spark, rows, "family string, text string").select(
            "family", _ngrams(col("text")).alias("grams")
        )
        for rows in (
            license_notices.generate_labelled_paragraphs(),
            license_notices.build_templates(),
        )
    )
    synthetic = stage(synthetic)
    templates = stage(templates.withColumnRenamed("grams", "template"))
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True
    ).fit(synthetic)
    vocabulary = vectorizer.vocabulary

    # Skip paragraphs with no in-vocabulary n-grams, since the intercepts alone predict unknown.
    vocab_sql = ", ".join(f"'{gram}'" for gram in vocabulary)
    paragraphs = stage(
        deduplicate_by_id(docs.select("doc_id", "text"))
        .select("doc_id", posexplode(split(sanitize_text(), PARAGRAPH_BREAK)))
        .toDF("doc_id", "paragraph", "text")
        .withColumn("grams", _ngrams(col("text")))
        .withColumn(
            "grams",
            expr(f"array_distinct(filter(grams, gram -> gram IN ({vocab_sql})))"),
        )
        .select("doc_id", "paragraph", explode(array("grams")).alias("grams"))
        .filter(size("grams") > 0)
    )
    sampled = bounded_sample(
        paragraphs.select("grams").distinct(), "grams", max_corpus_examples
    )
    examples = stage(
        synthetic.unionByName(
            _select_negative_examples(sampled, templates, min_similarity)
        )
    )
    is_held_out = pmod(xxhash64("grams"), lit(5)) == 0
    weights, intercepts = _fit_classifier(
        examples.filter(~is_held_out), vectorizer, vocabulary
    )
    held_out = _with_logits(
        examples.filter(is_held_out).distinct(), weights, intercepts
    )
    temperature, shift = _fit_calibration(held_out)

    probabilities = _calibrated_softmax(col("logits"), lit(temperature), lit(shift))
    argmax_position = array_position("chances", array_max("chances")).cast("int")
    return (
        _with_logits(paragraphs, weights, intercepts)
        .withColumn("chances", explode(array(probabilities)))
        .withColumn("family", element_at(lit(FAMILIES), argmax_position))
        .join(broadcast(templates), "family")
        .groupBy(
            "doc_id", "paragraph", "family", array_max("chances").alias("probability")
        )
        .agg(F.max(_template_similarity()).alias("similarity"))
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def summarize_document_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each `doc_id` with its confirmed `families`, `n_notices` and most probable license.

    `license_family` is `unknown` and `probability` null for a document without a confirmed notice.
    """
    licenses_by_doc = (
        notices.filter("confirmed")
        .groupBy("doc_id")
        .agg(
            F.max(struct("probability", "family")).alias("best"),
            array_sort(collect_set("family")).alias("families"),
            count("*").alias("n_notices"),
        )
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(licenses_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license_family"),
            "best.probability",
            coalesce("families", array()).alias("families"),
            coalesce("n_notices", lit(0)).alias("n_notices"),
        )
    )


def _ngrams(text: Column) -> Column:
    """Extract lowercase unigrams and bigrams, excluding stop words and version numbers."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = transform(
            next_words, lambda word, i: concat_ws(" ", get(words, i), word)
        )
        return concat(words, bigrams)

    words = regexp_extract_all(lower(text), lit(r"\p{L}+0?"), 0)
    return let(F.filter(words, lambda word: ~word.isin(STOP_WORDS)), append_bigrams)


def _template_similarity() -> Column:
    return size(array_intersect("template", "grams")) / size(array_distinct("template"))


def _select_negative_examples(
    sampled: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the sampled paragraphs that match no template, labelled as unknown."""
    templates_by_gram = templates.select("template", explode("template").alias("gram"))
    return (
        sampled.withColumn("gram", explode("grams"))
        .join(broadcast(templates_by_gram), "gram", "left")
        .groupBy("grams")
        .agg(count_if(_template_similarity() >= min_similarity).alias("confirmations"))
        .filter("confirmations = 0")
        .select(lit(UNKNOWN).alias("family"), "grams")
    )


def _label_index() -> Column:
    return (array_position(lit(FAMILIES), col("family")) - 1).cast("int")


def _fit_classifier(
    examples: DataFrame, vectorizer: CountVectorizerModel, vocabulary: list[str]
) -> tuple[DataFrame, list[float]]:
    """Fit a logistic regression and return per-family `weights` by `gram`, and the intercepts."""
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    model = classifier.fit(
        vectorizer.transform(examples.withColumn("label", _label_index())).coalesce(1)
    )
    rows = zip(vocabulary, model.coefficientMatrix.toArray().T.round(4).tolist())
    weights = create_literal_df(
        examples.sparkSession, rows, "gram string, weights array<double>"
    )
    return weights, model.interceptVector.toArray().round(4).tolist()


def _with_logits(
    df: DataFrame, weights: DataFrame, intercepts: list[float]
) -> DataFrame:
    """Add per-family `logits` to distinct rows. The templates bound the broadcast weights' size."""
    logits = [
        F.sum(col("weights")[i]) + intercept for i, intercept in enumerate(intercepts)
    ]
    return (
        df.withColumn("gram", explode(array_distinct("grams")))
        .join(broadcast(weights), "gram")
        .groupBy(*df.columns)
        .agg(array(*(F.round(logit, 4) for logit in logits)).alias("logits"))
    )


def _calibrated_softmax(
    logits: Column, temperature: Column, unknown_shift: Column
) -> Column:
    def exponentiate(logit: Column, family_index: Column) -> Column:
        shift = when(family_index == FAMILIES.index(UNKNOWN), unknown_shift).otherwise(
            0.0
        )
        return exp((logit - array_max(logits)) / temperature + shift)

    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return transform(exp_logits, lambda x: x / total)

    return let(transform(logits, exponentiate), normalize)


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class shift that minimize held-out log loss."""
    grid = nested_literal(
        list(product(_TEMPERATURES, _UNKNOWN_SHIFTS)), "array<array<double>>"
    )
    probabilities = _calibrated_softmax(
        col("logits"), col("setting")[0], col("setting")[1]
    )
    losses = (
        held_out.withColumn("setting", explode(grid))
        .groupBy("setting")
        .agg(avg(-log(get(probabilities, _label_index()) + 1e-12)).alias("loss"))
    )
    return tuple(losses.orderBy("loss", "setting").first().setting)
