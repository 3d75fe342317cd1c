"""Free-text survey jobs over ``survey_answers``.

Answers are cleaned into tokens once (:func:`answer_tokens`); the reports
count words, bigrams and trigrams, build a directed word graph, prune rare
terms and fit a topic model on what remains. With the dictionaries
``word_forms`` (lemmas, word classes, stop words) and ``word_emotions``
they also count lemmas, nouns, emotions and opinion words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import is_blank
from quarry.functions.text import clean_tokens
from quarry.operators.joins import broadcast_if_small
from quarry.operators.lexicon import except_terms, lemmatize, lexicon_scores, remove_stopwords
from quarry.operators.text import ngram_counts, prune_sparse_terms, term_counts
from quarry.sources.tables import load_table

TABLE = "survey_answers"

EMOTIONS = ["anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust"]
POLARITIES = ["negative", "positive"]
NOUN_TAGS = ["NOUN", "PROPN"]

# Stop words that change the sense of what follows stay in the texts.
KEPT_WORDS = ("not", "no", "but")


def answer_tokens(spark: SparkSession, root: str, drop_empty: bool = True) -> DataFrame:
    """``(answer_id, tokens)`` for non-null answers (and non-blank with ``drop_empty``)."""
    answers = load_table(spark, root, TABLE)
    kept = answers.filter(~is_blank("answer")) if drop_empty else \
        answers.filter(F.col("answer").isNotNull())
    return kept.select("answer_id", clean_tokens("answer").alias("tokens"))


def survey_word_frequencies(spark: SparkSession, root: str, min_count: int = 2,
                            max_length: int = 20, top: int = 100) -> DataFrame:
    """Top words by corpus count (ties by word), words under ``max_length`` characters."""
    words = (answer_tokens(spark, root)
             .select(F.explode("tokens").alias("word"))
             .filter(F.length("word") < max_length)
             .groupBy("word").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= min_count))
    # A top-k report: the per-partition top-k merges at most ``top`` rows each.
    best = words.orderBy(F.desc("n"), F.asc("word")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n"), F.asc("word"))))
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def survey_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Counts of adjacent token pairs within answers."""
    return ngram_counts(answer_tokens(spark, root, drop_empty=False), "tokens", 2)


def survey_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """Counts of three consecutive tokens within answers."""
    return ngram_counts(answer_tokens(spark, root, drop_empty=False), "tokens", 3)


def bigram_graph(bigrams: DataFrame, min_count: int = 3) -> DataFrame:
    """Edges word1 -> word2 with count >= ``min_count`` and the degrees in that edge set."""
    edges = (bigrams.filter(F.col("n") >= min_count)
             .select(F.col("word1").alias("src"), F.col("word2").alias("dst"), "n"))
    out_deg = edges.groupBy("src").agg(F.count("*").alias("src_out_degree"))
    in_deg = edges.groupBy("dst").agg(F.count("*").alias("dst_in_degree"))
    return (edges.join(out_deg, "src").join(in_deg, "dst")
            .select("src", "dst", "n", "src_out_degree", "dst_in_degree"))


def survey_bigram_graph(spark: SparkSession, root: str) -> DataFrame:
    """Directed word graph of frequent bigrams with node degrees."""
    return bigram_graph(survey_bigrams(spark, root))


def sparse_term_counts(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    tokens = answer_tokens(spark, root).filter(F.size("tokens") > 0)
    n_docs = tokens.count()
    counts = term_counts(tokens, "answer_id", "tokens")
    return prune_sparse_terms(counts, "answer_id", n_docs, min_share)


def survey_sparse_terms(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Answer-term counts of terms found in more than 1% of answers with tokens."""
    return sparse_term_counts(spark, root, min_share).select("answer_id", "term", "n")


def topic_model(counts: DataFrame, id_col: str, k: int = 5, top: int = 10,
                max_iter: int = 30, seed: int = 42) -> DataFrame:
    """Latent Dirichlet allocation over ``(id, term, n)``; top terms per topic.

    Probabilities are each topic's normalized term distribution. Every
    iteration reads every document, and the vocabulary holds every term.
    """
    docs = counts.groupBy(id_col).agg(
        F.flatten(F.collect_list(F.array_repeat("term", F.col("n").cast("int")))).alias("terms"))
    n_terms = max(1, counts.select("term").distinct().count())
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features", minDF=1.0, vocabSize=n_terms).fit(docs)
    # The fit reads all vectors in every round, so they are spread over all cores first.
    vectors = vectorizer.transform(docs).select("features").repartition(docs.sparkSession.sparkContext.defaultParallelism).persist()
    model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=1.0).fit(vectors)
    vectors.unpersist()
    topics = model.describeTopics(top)
    vocab = counts.sparkSession.createDataFrame(
        list(enumerate(vectorizer.vocabulary)), "term_index int, term string")
    exploded = topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    return (exploded.select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
                            F.col("tw.termIndices").alias("term_index"),
                            F.col("tw.termWeights").alias("probability"))
            .join(vocab, "term_index").select("topic", "rank", "term", "probability"))


def survey_topics(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five latent topics of the pruned answer-term counts, top ten terms each."""
    return topic_model(sparse_term_counts(spark, root), "answer_id", k=k)


def content_tokens(spark: SparkSession, root: str, keep: tuple[str, ...] = KEPT_WORDS) -> DataFrame:
    """``(answer_id, tokens)`` of non-null answers without stop words other than ``keep``."""
    stops = except_terms(load_table(spark, root, "word_forms").filter("stop").select("word"), keep)
    answers = answer_tokens(spark, root, drop_empty=False)
    return answers.select("answer_id", remove_stopwords("tokens", stops).alias("tokens"))


def survey_emotion_scores(spark: SparkSession, root: str) -> DataFrame:
    """Eight emotion and two polarity scores per non-null answer.

    A score is the number of distinct words of the answer, stop words left
    out, that the lexicon lists under that name.
    """
    return lexicon_scores(content_tokens(spark, root), "answer_id", "tokens",
                          load_table(spark, root, "word_emotions"), EMOTIONS + POLARITIES)


def _word_counts(tokens: DataFrame) -> DataFrame:
    return tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count("*").alias("n"))


def survey_noun_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lemma whose words are tagged as nouns or proper nouns."""
    forms = load_table(spark, root, "word_forms")
    nouns = forms.filter(F.col("tag").isin(NOUN_TAGS)).select(F.col("word").alias("term")).distinct()
    words = _word_counts(answer_tokens(spark, root, drop_empty=False))
    found = lemmatize(words.join(broadcast_if_small(nouns), "term", "left_semi"), forms)
    return found.groupBy(F.col("term").alias("lemma")).agg(F.sum("n").alias("n"))


def survey_text_report(spark: SparkSession, root: str, keep: tuple[str, ...] = KEPT_WORDS,
                       min_length: int = 3, max_length: int = 19) -> DataFrame:
    """One table ``(section, term, n)`` with all word statistics of the answers.

    Sections: ``word`` (lemmas of ``min_length`` to ``max_length`` characters),
    ``bigram`` and ``trigram`` (neighbours once stop words are gone),
    ``positive`` and ``negative`` (words of that polarity), ``emotion``
    (each score summed over all answers, zeros included) and ``noun``.
    """
    tokens = content_tokens(spark, root, keep)
    emotions = load_table(spark, root, "word_emotions")
    words = _word_counts(tokens)
    lemmas = (lemmatize(words, load_table(spark, root, "word_forms")).groupBy("term").agg(F.sum("n").alias("n"))
              .filter(F.length("term").between(min_length, max_length)))
    sections = {"word": lemmas}
    for name, n in (("bigram", 2), ("trigram", 3)):
        parts = [f"word{i + 1}" for i in range(n)]
        sections[name] = ngram_counts(tokens, "tokens", n).select(F.concat_ws(" ", *parts).alias("term"), "n")
    for name in POLARITIES:
        listed = emotions.filter(F.col("emotion") == name).select(F.col("word").alias("term")).distinct()
        sections[name] = words.join(broadcast_if_small(listed), "term", "left_semi")
    names = EMOTIONS + POLARITIES
    totals = survey_emotion_scores(spark, root).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    sections["emotion"] = totals.select(F.inline(F.array(
        *[F.struct(F.lit(c).alias("term"), F.col(c).alias("n")) for c in names])))
    sections["noun"] = survey_noun_counts(spark, root).withColumnRenamed("lemma", "term")
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("section"), "term", "n") for name, rows in sections.items()])
