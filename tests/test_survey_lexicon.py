"""Survey reports built on the dictionaries, against plain Python counts."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.plans import survey


def plain_report(root):
    forms = pq.read_table(f"{root}/word_forms.parquet").to_pylist()
    lexicon = {(r["word"], r["emotion"]) for r in pq.read_table(f"{root}/word_emotions.parquet").to_pylist()}
    answers = {r["answer_id"]: r["answer"] for r in pq.read_table(f"{root}/survey_answers.parquet").to_pylist()}
    stops = {r["word"] for r in forms if r["stop"]} - {"not", "no", "but"}
    lemma = {r["word"]: r["lemma"] or r["word"] for r in forms}
    nouns = {r["word"] for r in forms if r["tag"] in ("NOUN", "PROPN")}
    names = {e for _, e in lexicon}
    report, scores = Counter(), {}
    for answer, text in answers.items():
        if text is None:
            continue
        tokens = [t for t in re.sub(r"[!-/0-9:-@\[-`{-~]", "", text).lower().split() if len(t) > 1]
        kept = [t for t in tokens if t not in stops]
        for t in tokens:
            report["noun", lemma.get(t)] += t in nouns
        for i, t in enumerate(kept):
            word = lemma.get(t, t)
            report["word", word] += 3 <= len(word) <= 19
            report["bigram", " ".join(kept[i:i + 2])] += i + 2 <= len(kept)
            report["trigram", " ".join(kept[i:i + 3])] += i + 3 <= len(kept)
            for polarity in ("positive", "negative"):
                report[polarity, t] += (t, polarity) in lexicon
        scores[answer] = {e: sum((t, e) in lexicon for t in set(kept)) for e in names}
    report = +report
    for e in names:
        report["emotion", e] = sum(s[e] for s in scores.values())
    return report, scores


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_text_report_equals_plain_counts(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    report, scores = plain_report(root)
    rows = survey.survey_text_report(spark, root).collect()
    assert {(r.section, r.term): r.n for r in rows} == report and len(rows) == len(report)
    found = {r["answer_id"]: r.asDict() for r in survey.survey_emotion_scores(spark, root).collect()}
    assert found == {k: {"answer_id": k, **v} for k, v in scores.items()}
    assert {r.lemma: r.n for r in survey.survey_noun_counts(spark, root).collect()} == {
        t: n for (section, t), n in report.items() if section == "noun"}
