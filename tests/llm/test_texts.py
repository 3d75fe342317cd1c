"""Text operators against plain Python versions of their rules."""

import random
import re
import time

import pyarrow as pa

from quarry.llm.decontamination import find_benchmark_text
from quarry.llm.main_text import main_text
from quarry.llm.quality import judge_documents
from quarry.llm.toxicity import train

DRAW = random.Random(5)


def made_up(words, kinds):
    return " ".join(f"w{DRAW.randrange(kinds)}" for _ in range(words))


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_counts_and_outliers(spark):
    """Made-up texts: plain ones, ones that repeat themselves, and a few full of symbols and capitals."""
    texts = [made_up(DRAW.randrange(1, 80), 3) for _ in range(30)] + [made_up(60, 10**6) for _ in range(300)]
    texts += [None, "", " \n\t ", "a b\na b\n \n \na b", "é € 漢 " * 9, "x " * 4000, "one two three four five", "a b c d e f a b c d e"]
    junk = [" ".join(f"W{DRAW.randrange(10**6)}#*$%" for _ in range(60)).replace("W", "WXYZ") for _ in range(5)]
    rows = [(i, t, DRAW.choice(["en", None]), None) for i, t in enumerate(texts + junk)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows)
    for i, text, _, _ in rows:
        assert tuple(found[i])[1:7] == counts_of(text), text
        assert not (found[i].base_failed and found[i].kept)
    assert not any(found[i].kept for i in range(len(texts), len(rows)))
    assert all(found[i].kept for i in range(30, 330))


def test_small_languages_are_judged_by_their_own_centre(spark):
    """Made-up words in three languages, one without capitals, and a few texts full of symbols."""
    draw = random.Random(8)

    def text(letters, words, capital):
        made = ["".join(draw.choices(letters, k=draw.randrange(2, 9))) for _ in range(words)]
        return " ".join(w.capitalize() if capital and i % 8 == 0 else w for i, w in enumerate(made))

    latin, arabic = "abcdefghijklmnoprstuvwz", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"
    rows = [(text(latin, draw.randrange(50, 900), True), "en", "a") for _ in range(150)]
    rows += [(text(latin, draw.randrange(50, 900), True), "de", f"s{i % 3}") for i in range(90)]
    rows += [(text(arabic, draw.randrange(50, 3000), False), "ar", f"s{i % 3}") for i in range(20)]
    junk = [(" ".join(f"#*$%{w}|<>" for w in text(letters, 90, False).split()), lang, "s1") for letters, lang in ((latin, "de"), (arabic, "ar"))]
    # Nothing of its kind stands beside a text that is alone in its source or language.
    junk += [(junk[0][0], "en", "new"), (junk[0][0], "xx", "new")]
    rows += [(text(latin, 300, True), "en", "other"), (text(latin, 300, True), "yy", "other"), (text(arabic, 2000, False), "zz", "a")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + junk)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge_documents(docs).collect() if not r.kept} == set(range(len(rows), len(rows + junk)))
    assert judge_documents(docs.limit(0)).count() == 0


def test_benchmark_passages_equal_plain_search(spark):
    items = [(str(i), made_up(n, 4)) for i, n in enumerate([3, 10, 11, 14, 30])] + [("e", None), ("f", "..."), ("g", "Únique ünit")]
    texts = [made_up(DRAW.randrange(1, 300), 4) for _ in range(40)] + [None, "", items[4][1].upper(), f"so {items[3][1]}. End", "x únique ünit y Únique, ünit"]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, items int").repartition(3)
    bench = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 60):
        found = {r.row.doc_id: r for r in find_benchmark_text(docs, bench, block_bytes=block_bytes).collect()}
        for i, text in enumerate(texts):
            own, hit, held = words(text), set(), set()
            for item, passage in items:
                wanted = words(passage)
                for k in range(max(len(wanted) - 10, 0) + 1 if wanted else 0):
                    window = wanted[k:k + 10]
                    for at in range(len(own) - len(window) + 1):
                        if own[at:at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            held.add(item)
            assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(held))
            assert words(found[i].clean_text) == [w for k, w in enumerate(own) if k not in hit]


def test_main_text_of_pages():
    """A made-up page with the usual surroundings of an article."""
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
      text.<p>Short.<script>var a="</p>";</script><aside>Side</aside><form><p>Mail</p></form><p>Last&nbsp;one</p></article>
      <div id="comments"><p>Reader says a lot of things here, more than the article does, on and on and on.</p></div><footer>End</footer>"""
    assert main_text(page) == "A & B\n\nFirst bold text.\n\nShort.\n\nLast one"
    assert [main_text(x) for x in (None, "", "<p>", "<!-- x", "plain  text", "<nav>x</nav>")] == ["", "", "", "", "plain text", ""]


def test_frames_named_after_their_surroundings_keep_the_article():
    """Made-up pages whose frame has a name or tag that usually means other text."""
    text = "The text of the article goes on and on."
    for page in (f'<div class="content-sidebar-wrap"><main><p>{text}</p></main><aside>Side</aside></div>',
                 f'<div class="site has-sidebar"><p>{text}</p><nav>Menu</nav></div>',
                 f'<div class="sidebar"><article>{text}</article></div><footer>{text * 9}</footer>',
                 f'<form><p>{text}</p><div class="site-footer">End</div></form>'):
        assert main_text(page) == text


def test_unclosed_tags_cost_no_more_than_their_length():
    for piece in ("if a <b and c ", '<b ">" ', "<script ", "<! ", "<b ' "):
        seconds = []
        for copies in (20_000, 80_000):
            start = time.process_time()
            main_text("<p>" + piece * copies)
            seconds.append(time.process_time() - start)
        assert seconds[1] < 12 * seconds[0] + 0.2
    assert main_text("<p>if a <b and c") == "if a <b and c"


def test_all_articles_stay_and_responses_go():
    page = "<main><article><p>One.</p></article><article><h2>Two</h2><p>More.</p></article></main><section id=responses><p>No!</p></section>"
    assert main_text(page) == "One.\n\nTwo\n\nMore."
    assert main_text(page.replace("</main>", "").replace("</section>", "</section></main>")) == "One.\n\nTwo\n\nMore."


def test_text_goes_on_after_thin_lines():
    """A made-up page without an article element: one very long paragraph, a list, and more paragraphs."""
    blocks = ["long " * 1200, *["point " * 25] * 4, *["Full text. " * 40] * 6, *["Short item"] * 4, *["More text. " * 40] * 6]
    page = "".join(f"<p>{b}</p>" for b in blocks) + "<p>Link</p>" * 30 + "<p>All rights reserved by the makers of this page.</p>"
    found = main_text(page).split("\n\n")
    assert found[:len(blocks)] == [b.strip() for b in blocks] and len(found) <= len(blocks) + 1


def test_misspelt_insults_score_high():
    """Made-up toxic texts; the test misspells a word that the training spells right."""
    texts = [made_up(30, 500) for _ in range(400)]
    texts[::2] = [f"{t} blockheadish {t}" for t in texts[::2]]
    model = train(pa.array(texts), pa.array([1, 0] * 200).to_numpy())
    scores = model.scores(pa.array([made_up(40, 500) + " blockheadis1", made_up(40, 500), "", None]))
    assert scores[0] > 0.5 > scores[1] and ((scores >= 0) & (scores <= 1)).all()
