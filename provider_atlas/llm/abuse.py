"""Learn a lexicon of abusive words and stems from documents labelled for toxicity."""

import string
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    split,
    struct,
    substring,
)

from provider_atlas.llm.frames import stage

# Word thresholds: the number and fraction of documents containing the word that are toxic.
MIN_TOXIC_DOCUMENTS = 7
MIN_WORD_TOXIC_RATIO = 0.98
MIN_LEADERS = 3
# Stem thresholds: the number of distinct words with that prefix, and their mean toxic ratio.
MIN_WORD_FORMS = 8
MIN_STEM_TOXIC_RATIO = 0.85
STEM_LENGTHS = range(3, 9)


class Lexicon(NamedTuple):
    """Abusive `words`, plus `stems` that cover word forms too rare to learn individually."""

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()

    def has_word(self, words: pa.Array) -> pa.Array:
        """Check whether each lowercase word is in the lexicon."""
        return pc.is_in(words, pa.array(self.words, words.type))

    def has_stem(self, words: pa.Array) -> pa.Array:
        """Check whether each lowercase word starts with a stem in the lexicon."""
        if not self.stems:
            return pa.repeat(False, len(words))
        return pc.match_substring_regex(words, f"^(?:{'|'.join(self.stems)})")


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn a lexicon from a bounded sample (`doc_id`, `text`, `toxic`); empty if none is toxic."""
    words = explode(array_distinct(split(lower("text"), r"\s+")))
    doc_words = sample.select("doc_id", "toxic", words.alias("word")).withColumn(
        "word", btrim("word", lit(string.punctuation))
    )
    vocabulary = stage(
        doc_words.groupBy("word")
        .agg(
            count_if("toxic").alias("support"),
            avg(col("toxic").cast("int")).alias("share"),
        )
        .filter("word != ''")
    )
    stems = _learn_stems(vocabulary)
    terms = tuple(
        word for word in _words(doc_words, vocabulary) if not word.startswith(stems)
    )
    return Lexicon(terms, stems)


def _words(doc_words: DataFrame, vocabulary: DataFrame) -> list[str]:
    """Select words found almost exclusively in toxic documents, discounting duplicate documents.

    A toxic document's `leader` is its candidate word with the highest support, and is always
    selected. Any other word must appear in no non-toxic document and co-occur with at least
    `MIN_LEADERS` distinct leaders. This excludes the rare words of a heavily duplicated toxic
    document, since duplicates share the same leader.
    """
    candidates = vocabulary.filter(
        f"support >= {MIN_TOXIC_DOCUMENTS} AND share >= {MIN_WORD_TOXIC_RATIO}"
    )
    top_candidate = F.max(struct("support", "word")).over(Window.partitionBy("doc_id"))
    selected = (
        doc_words.filter("toxic")
        .join(candidates, "word")
        .withColumn("leader", top_candidate["word"])
        .groupBy("word", "share")
        .agg(
            expr("bool_or(word = leader) AS leads"),
            count_distinct("leader").alias("leaders"),
        )
        .filter(f"leads OR share = 1 AND leaders >= {MIN_LEADERS}")
    )
    return sorted(row.word for row in selected.collect())


def _learn_stems(vocabulary: DataFrame) -> tuple[str, ...]:
    """Find the shortest alphabetic prefixes shared by many words with a high mean toxic ratio.

    Words are weighted equally regardless of frequency, so duplicate documents add no evidence.
    """
    prefixes = array_distinct(
        array(*[substring("word", 1, size) for size in STEM_LENGTHS])
    )
    candidates = (
        vocabulary.select("share", explode(prefixes).alias("stem"))
        .groupBy("stem")
        .agg(count("*").alias("forms"), avg("share").alias("share"))
        .filter(f"forms >= {MIN_WORD_FORMS} AND share >= {MIN_STEM_TOXIC_RATIO}")
    )
    shortest_stems = ()
    for stem in sorted(row.stem for row in candidates.collect()):
        if stem.isalpha() and not stem.startswith(shortest_stems):
            shortest_stems += (stem,)
    return shortest_stems
