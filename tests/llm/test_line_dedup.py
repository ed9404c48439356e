import random
import tempfile
import time
from pathlib import Path

from clickscore.llm.line_dedup import drop_repeated_lines


def line(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_one_occurrence_of_each_group_stays(docs_of):
    shared, other, near = line(1), line(2), line(1, 60).replace(" ", ", ", 5).upper() + " 17."
    edited = shared[:-1] + "q"
    docs = docs_of([
        (3, f"{shared}\n{line(3)}", "a"), (1, f"{line(4)}\n{near}\nshort line", "a"), (2, f"short line\n{edited}\n{other}\n{other}", "b"),
        (4, None, "a"), (5, "", "a"), (None, shared, None), (6, "\n\n" + other, "c"),
    ]).selectExpr("*", "1 AS pos", "2 AS row")
    out = drop_repeated_lines(docs)
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[1] == f"{line(4)}\n{near}\nshort line"
    assert texts[3] == line(3) and texts[None] == "" and texts[4] is None and texts[5] == "" and texts[6] == "\n"
    assert texts[2] == other
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "pos", "row", "text", "n_dropped_lines"]


def test_copies_of_short_lines_go(docs_of):
    chinese = "这是一行没有空格的长句子"
    docs = docs_of([(1, f"Read more\n{chinese}\n--\n1", "a"), (2, f"read more!\n{chinese}\n--\n2\nread less", "a")])
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: f"Read more\n{chinese}\n--\n1", 2: "--\n2\nread less"}


def test_lines_that_differ_in_a_number_stay(docs_of):
    texts = ["return 0;", "return 1;", "Chapter 12"]
    out = drop_repeated_lines(docs_of([(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.text for r in out} == set(texts)


def test_near_lines_need_similar_spelling(docs_of):
    words = line(7, 40).split(" ")
    swapped = " ".join(reversed(words))  # the same words in another order
    texts = {r.doc_id: r.text for r in drop_repeated_lines(docs_of([(1, " ".join(words), "a"), (2, swapped, "a")])).collect()}
    assert texts[2] == swapped
    moved = " ".join(words[1:] + words[:1])
    texts = {r.doc_id: r.text for r in drop_repeated_lines(docs_of([(1, " ".join(words), "a"), (2, moved, "a")])).collect()}
    assert texts[2] == ""


def test_repeated_rows_and_empty_table(docs_of):
    rows = [(1, line(1), "a"), (1, line(1), "a"), (2, line(1), "a")]
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs_of(rows)).collect()) == [(1, line(1)), (1, line(1)), (2, "")]
    assert drop_repeated_lines(docs_of([])).count() == 0


def test_many_equal_rows_count_once(docs_of):
    rows = [(1, line(1), "a")] * 40 + [(2, f"{line(1)}\n{line(2)}", "a")]
    out = drop_repeated_lines(docs_of(rows)).collect()
    assert sorted({(r.doc_id, r.text) for r in out}) == [(1, line(1)), (2, line(2))] and len(out) == 41


def test_groups_equal_those_of_comparing_all_pairs(docs_of):
    """Families of edited lines, some of them chains whose ends are far apart."""
    rng = random.Random(5)
    texts = []
    for family in range(6):
        words = line(100 + family, 80).split(" ")
        for _ in range(25):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(80)] = line(rng.random(), 1)
    rng.shuffle(texts)

    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            # Words change in place, so the number of places that differ is the number of edits.
            if sum(x != y for x, y in zip(a.split(" "), b.split(" "))) <= 16:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    out = drop_repeated_lines(docs_of([(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id for r in out if r.text} == set(root)
    assert 6 <= len(set(root)) < len(texts) / 2


def shuffles_on_disk():
    return {f.name.split("_")[1] for f in Path(tempfile.gettempdir()).glob("blockmgr-*/*/shuffle_*.data")}


def test_finished_steps_leave_no_shuffle_files(spark, docs_of):
    """The shuffle behind the kept table of lines may outlast its query, and stages that a changed plan no longer needed."""
    docs = docs_of([(i, f"{line(i % 3)}\n{line(i)} {i}", "a") for i in range(9)])
    before = shuffles_on_disk()
    out = drop_repeated_lines(docs)
    deadline = time.time() + 10
    while len(left := shuffles_on_disk() - before) > 3 and time.time() < deadline:
        time.sleep(0.2)
    assert len(left) <= 3
    assert out.count() == out.count() == 9


def test_kept_lines_leave_no_copy_of_the_texts(spark, docs_of):
    """Only small shuffle files may stay, not the one that brought equal lines together."""
    texts = ["\n".join(line(1000 * i + k) for k in range(50)) for i in range(40)]
    folder = Path(tempfile.gettempdir())
    before = set(folder.glob("blockmgr-*/*/shuffle_*.data"))
    out = drop_repeated_lines(docs_of([(i, t, "a") for i, t in enumerate(texts)]))
    size, deadline = sum(map(len, texts)), time.time() + 10
    while (left := sum(f.stat().st_size for f in set(folder.glob("blockmgr-*/*/shuffle_*.data")) - before)) > size / 10 and time.time() < deadline:
        time.sleep(0.2)
    assert left <= size / 10
    assert {r.text for r in out.collect()} == set(texts)


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_are_found(docs_of, small_documents):
    """Lines of the test table with words changed, added and removed; each pair is a document of its own source."""
    rng = random.Random(11)
    lines = sorted({x.strip().lower() for t in small_documents["text"].dropna() for x in t.split("\n") if len(x.split()) >= 5})
    words = sorted({w for x in lines for w in x.split()})
    pairs = []
    for first in rng.sample(lines, 600):
        second = first.split()
        for _ in range(rng.randint(1, max(1, len(second) // 8))):
            at = rng.randrange(len(second))
            second[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
        if word_edits(first.split(), second) <= len(second) // 5 and first.split() != second:
            pairs.append((first, " ".join(second)))
    out = drop_repeated_lines(docs_of([(i, t, "a") for i, t in enumerate(x for p in pairs for x in p)])).collect()
    missed = sum(bool(r.text) for r in out if r.doc_id % 2)
    assert len(pairs) > 400 and missed <= len(pairs) / 10, (missed, len(pairs))
