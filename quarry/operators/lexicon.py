"""Operators that look words up in dictionary tables.

Dictionaries belong to a language and do not grow with the texts. Stop words
are removed from token arrays in place, through a hash set in the generated
code, so no text is taken apart. Lemmas and scores are joined to word counts
or to the distinct words of a text; the dictionary side is broadcast after a
check of its size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small


def except_terms(terms: DataFrame, keep: Iterable[str]) -> list[str]:
    """Distinct non-null words of a one-column table that are not in ``keep``, sorted."""
    return sorted({r[0] for r in terms.distinct().collect()} - {None, *keep})


def remove_stopwords(tokens: Column | str, stopwords: list[str]) -> Column:
    """``tokens`` without the listed words; order and repeats of the others stay."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(t, lambda word: ~word.isin(stopwords)) if stopwords else t


def lemmatize(words: DataFrame, forms: DataFrame, word: str = "term") -> DataFrame:
    """Rows of ``words`` with ``word`` replaced by its lemma in ``forms(word, lemma)``.

    Words that are not listed, or whose lemma is null, stay as they are. Works
    on token rows as well as on counts; repeated dictionary rows count once.
    """
    lemmas = forms.groupBy(F.col("word").alias(word)).agg(F.min("lemma").alias("_lemma"))
    return (words.join(broadcast_if_small(lemmas), word, "left")
            .withColumn(word, F.coalesce("_lemma", word)).drop("_lemma"))


def lexicon_scores(docs: DataFrame, id_col: str, tokens: str, lexicon: DataFrame,
                   names: list[str]) -> DataFrame:
    """One row per document with a column per name: its distinct words that ``lexicon`` lists under it.

    ``lexicon`` has ``word`` and ``emotion``; a word may stand under several
    names. Documents without listed words get zeros.
    """
    scores = lexicon.groupBy("word").agg(F.collect_set("emotion").alias("_names"))
    words = docs.select(id_col, F.explode_outer(F.array_distinct(tokens)).alias("word"))
    found = words.join(broadcast_if_small(scores), "word", "left")
    return found.groupBy(id_col).agg(
        *[F.count_if(F.array_contains("_names", name)).alias(name) for name in names])
