"""Corpus operators against brute force on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, disclosure, language, licences, line_dedup, linking, mixing, near_duplicates, quality, token_counts, url_trust, words

WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu", "re") for b in ("ba", "do", "fi", "gu") for c in ("", "s", "nt", "r", "l")]
DOCS = "doc_id long, text string, lang string, source string, size string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, a repeated row, and a column named like an output."""
    base = prose(1, 120)
    near = [" ".join(w if k != i else "changed" for k, w in enumerate(base.split())) for i in range(10, 110, 9)]
    texts = [base, base.upper(), *near, prose(2, 300), "", None, "   \n\t", "one", "One", "two words", "x" * 50_000, prose(3, 60) + "\n" + prose(4, 60), prose(4, 60)]
    rows = [(i, t, None if i % 5 == 0 else "aa", None if i % 7 == 0 else f"s{i % 3}", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCS).cache()


def groups(sets: dict, percent: int) -> dict:
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in sets}


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    got = near_duplicates.near_duplicates(docs, size=4).collect()
    assert len(got) == docs.count() and got[0]["size"] == "kept"
    assert {r.doc_id: r.component_id for r in got} == groups(sets, 80)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_group_similar_to_its_hub_only_in_part_keeps_all_links():
    import numpy as np
    import pandas as pd

    from tallyhouse.llm.linking import tile_links

    sets = {1: range(0, 10), 2: range(1, 11), 3: range(30, 40), 4: range(30, 41), 5: range(60, 70)}
    rows = [(i, np.array(s), left, False) for i, s in sets.items() for left in (True, False)]
    links = tile_links(pd.DataFrame(rows, columns=["id", "items", "left", "linked"]), 80)
    assert {frozenset(x) for x in links.itertuples(index=False, name=None)} == {frozenset((1, 2)), frozenset((3, 4))}


def test_rows_of_different_tiles_are_not_compared():
    rows = [(i, np.arange(10), i % 2 == 0, False) for i in range(1, 7)]
    links = linking.tile_links(pd.DataFrame(rows, columns=["id", "items", "left", "linked"]), 80, [0, 2, 5])
    assert list(links.itertuples(index=False, name=None)) == [(2, 1), (4, 3), (4, 5)]


def test_repeated_lines_equal_brute_force(spark):
    lines = [prose(i, 12) for i in range(6)]
    texts = ["\n".join([lines[0], lines[1], "}", lines[0]]), lines[1] + "\n" + lines[2].replace("k", "c", 1) + "\n}", lines[2], None, "", lines[3] + "é\n\n" + lines[4]]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, lines[0])], "doc_id long, text string")
    where, sets = defaultdict(list), {}
    for d, t in enumerate(texts):
        for n, line in enumerate((t or "").split("\n")):
            if line.strip():
                where[d, n] = line
                sets[d, n] = {line[k : k + 5] for k in range(max(1, len(line) - 4))}
    dropped = {k for k, first in groups(sets, 80).items() if k != first}
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert {(d, n) for d, r in got.items() for n in r.removed} == dropped
    assert got[0].text == "\n".join([lines[0], lines[1], "}"]) and got[1].removed == [0, 2] and got[3].text is None and got[None].text == lines[0]
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns


def test_short_lines_and_lines_with_a_changed_word_repeat(spark):
    line = "the grey heron waits beside the old mill pond at dawn"
    texts = [f"Les.\n{line}\n  \n      ", f"les.\n{line.replace('grey', 'gray')}\n  \n      \nLe", "Les."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.removed for r in line_dedup.dedup_lines(docs).collect()} == {0: [], 1: [0, 1], 2: [0]}
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs).collect()} == {0, 1}


def test_shingles_stay_inside_their_line():
    texts = ["abcdef\r\nÉab\n\n  \n日本語テキスト", None, "", "\nxyz\n", "ABCDE", "é"]
    ((_, _, data, offsets),) = words.arrow_chunks(pa.array(["cut off", *texts])[1:])
    lines = words.Lines(data, offsets)
    hashes, starts = lines.shingles(5)
    runs, places = [], []
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if line.strip():
                runs.append([line[k : k + 5].lower() if line.isascii() else line[k : k + 5] for k in range(max(1, len(line) - 4))])
                places.append((i, n))
    assert [(t, n) for t, n, full in zip(lines.text, lines.number, lines.full) if full] == places
    assert [b - a for a, b in zip(starts, starts[1:]) if b > a] == [len(x) for x in runs]
    named = dict(zip(hashes.tolist(), sum(runs, [])))
    assert [named[h] for h in hashes.tolist()] == sum(runs, []) and len(named) == len(set(sum(runs, [])))


def test_a_line_that_stands_in_many_texts_of_a_batch_is_posted_once():
    line = prose(1, 12)
    texts = pa.array([f"{line}\n{prose(i, 20_000)}" for i in range(2, 8)])
    (known,) = words.Lines(np.frombuffer(line.encode(), np.uint8), np.array([0, len(line)])).ids().tolist()
    posted = [i for part in line_dedup.line_postings([pa.record_batch([texts], ["text"])]) for i in part.column(1).to_pylist()]
    assert posted.count(known) == line_dedup.BANDS and len(posted) == 7 * line_dedup.BANDS


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    # made-up text with a special token, signs, other scripts and odd white space
    odd = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(99, "a<|endoftext|> b's 　 12½ 日本語 👍🏽\r\n\x0b\x1c  x")], "doc_id long, text string"))
    for r in token_counts.count_tokens(odd, path).collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 512)


def test_languages_are_recognised_on_held_out_texts(spark):
    r = random.Random(5)
    alphabets = {"aa": "abcdeilmnorst", "bb": "abcdeghiknrsuw", "cc": "абвгдеиклмнор"}

    def text(lang):
        local = random.Random(lang)
        words = ["".join(local.choice(alphabets[lang]) for _ in range(local.randint(2, 8))) for _ in range(200)]
        return " ".join(r.choice(words) for _ in range(40))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(alphabets) * 20)]
    learned = language.learn_languages(spark.createDataFrame(rows[:30] + [(98, None, "aa"), (99, "abc", None)], "doc_id int, text string, lang string"))
    test = spark.createDataFrame(rows[30:] + [(90, None, "und"), (91, "12 !?", "und")], "doc_id int, text string, lang string")
    got = language.identify_languages(test, learned).collect()
    assert all(x.lang_pred == x.lang and 0 <= x.score <= 1 for x in got)
    assert {x.lang_pred for x in language.identify_languages(test, {}).collect()} == {"und"}


def test_personal_data_is_found_where_plain_patterns_find_it(spark):
    # made-up addresses and numbers; the card numbers are well-known test numbers
    texts = ["é a.b@c.de_x@y.z. 1.2.3.4.5.6.7.8 300.1.1.1", "card 4111 1111 1111 1111, 4111111111111112 +49 (30) 123-4567 and +1 2", "9" * 30_000 + "a." * 9_000, None, ""]
    got = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).select("doc_id", disclosure.describe(F.col("base"))).collect()
    found = {r[0]: r[1] for r in got}
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    plain = [(m.start(), k, m.end()) for k, p in patterns.items() for m in re.finditer(p, texts[0]) if k == "email" or max(map(int, m[0].split("."))) < 256]
    assert found[0] == ",".join(f"{k}:{a}:{b}" for a, k, b in sorted(plain))
    assert found[1] == "card:5:24,phone:43:60" and found[2] == found[3] == found[4] == ""


def test_terms_that_reveal_an_address_are_masked(spark):
    # made-up people
    rows = [(i, f"{prose(i, 8)} Zorbleth writes from z@mail.test to {prose(i + 50, 8)}") for i in range(8)]
    rows += [(20, "Zorbleth was here"), (21, f"others {'writes from home to ' * 30} {prose(7, 400)}")]
    got = {r.doc_id: r.text for r in disclosure.remove_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), threshold=0.8).collect()}
    assert got[20] == "[term] was here" and "[email]" in got[0] and "Zorbleth" not in got[0] and got[21] == rows[-1][1]


def test_terms_beside_an_address_used_twice_are_masked(spark):
    # made-up people; the words around them are drawn from many, as in a large corpus
    r = random.Random(8)
    words = ["".join(r.choice("abcdeilmnorst") for _ in range(3)) for _ in range(400)]

    def text(n):
        return " ".join(r.choice(words) for _ in range(n))

    rows = [(i, f"{text(30)} Zorbleth writes from z@mail.test to {text(30)}") for i in range(2)]
    rows += [(2, "Zorbleth was here"), *((i, text(20_000) + " writes from" * 5) for i in range(3, 23))]
    got = {r.doc_id: r.text for r in disclosure.remove_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[2] == "[term] was here" and got[0] == rows[0][1].replace("Zorbleth", "[term]").replace("z@mail.test", "[email]") and got[3] == rows[3][1]


def test_a_hub_is_turned_into_items_once_for_all_its_members():
    seen = []

    def sets(texts):
        seen.extend(texts)
        return (np.array([len(t)]) for t in texts)

    assert [int(x[0]) for x in linking.sets_of_runs(pd.Series(["a", "a", "bb", "bb", "a"]), sets)] == [1, 1, 2, 2, 1]
    assert seen == ["a", "bb", "a"]


def test_common_words_near_an_address_are_ruled_out_by_an_estimate(spark):
    # made-up uses of a name and of a common word
    uses = spark.range(5000).select(F.when(F.col("id") < 3, "zorbleth").otherwise("from").alias("term"), F.xxhash64("id").alias("place"))
    pairs = spark.createDataFrame([("z@mail.test", "zorbleth", 3, 3, 5000), ("z@mail.test", "from", 3, 3, 5000)], "entity string, term string, n_both long, n_entity long, n_all long")
    assert [r.term for r in disclosure.rare_enough(pairs, uses, 0.9).collect()] == ["zorbleth"]


def test_copies_of_a_text_do_not_hide_a_revealing_term(spark):
    # made-up people
    r = random.Random(9)
    words = ["".join(r.choice("abcdeilmnorst") for _ in range(3)) for _ in range(400)]
    texts = [" ".join(r.choice(words) for _ in range(30)) + f" Zorbleth z@mail.test {r.choice(words)} {r.choice(words)} {i}" for i in range(6)]
    rows = [(i, t) for i, t in enumerate(texts * 300)] + [(9999, " ".join(r.choice(words) for _ in range(40_000)))]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id < 6").collect()
    assert all("Zorbleth" in [s.value for s in x.spans] for x in found)


def test_benchmark_items_are_found_inside_documents(spark):
    item = prose(9, 40)
    edited = item.split()
    edited[20] = "other"
    texts = [prose(10, 50) + " " + item.upper().replace(" ", ", ") + " " + prose(11, 50), " ".join(edited), prose(12, 80), None, "", item[: len(item) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(13, 30)), (1, item)], "item_id int, text string")
    assert [(r.doc_id, r.item_id, r.start, r.n_words) for r in decontamination.contaminated(docs, bench).collect()] == [(0, 1, 50, 40)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {1, 2, 3, 4, 5}
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_benchmark_items_cut_or_changed_at_either_end_are_found(spark):
    def weighted(a, b):
        a, b = (Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in (a, b))
        return (a & b).total() / (a | b).total()

    items = {i: prose(100 + i, 15 + i % 45).split() for i in range(90)}
    texts, wanted = [], set()
    for i, words in items.items():
        for k in range(1, 8):
            other = prose(1000 + 10 * i + k, k).split()
            for window in (words[:-k] + other, other + words[k:], words[:-k]):
                if weighted(window, words) >= 0.8:
                    wanted.add((len(texts), i))
                texts.append(" ".join(window))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()} == wanted


def test_benchmark_items_of_a_few_words_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(0, prose(1, 40) + " Zig zag, zog zug! " + prose(2, 40)), (1, "zig zag"), (2, prose(3, 40) + " zig zog"), (3, "zog")], "doc_id int, text string")
    bench = spark.createDataFrame([(1, "zig zag zog zug"), (2, "zig zag"), (3, prose(4, 20))], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {(0, 1, 40), (0, 2, 40), (1, 2, 0)}


def test_mix_meets_targets_and_reruns_agree(spark):
    r = random.Random(3)
    rows = [(i, " ".join(["w"] * r.randint(0, 90)), r.choice(["a", "b", "c", None]), 1) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    got = mixing.mix_sources(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for x in got:
        sizes[x.source] += x.size
        taken[x.source] += x.size * x.copies
        target[x.source] = x.target
        assert x.copies <= 2 and x.size == len(rows[x.doc_id][1].split())
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in sizes:
        assert target[s] <= 2 * sizes[s] + 1e-6 and taken[s] == pytest.approx(target[s], rel=0.03)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    assert {x["size"] for x in mixing.mixture(docs).collect()} == {1}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_measures_equal_brute_force(docs):
    for r in quality.judge_quality(docs).collect():
        words, text = re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), r.text or ""
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert quality.keep_good(docs).where("doc_id = 0").count() == 0 or quality.keep_good(docs).columns == docs.columns


def test_rules_are_ordered_by_what_they_reject(spark):
    docs = spark.createDataFrame([("# " * 60 + prose(i, 60),) for i in range(40)] + [(None,), ("x" * 30_000,)], "text string")
    assert quality.order_rules(docs)[0].name in {"a markup symbol for every fifth word", "over half of the words repeated"}
    assert quality.order_rules(docs.limit(0)) == list(quality.RULES) and quality.keep_good(docs).count() == 0


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = '<a href="https://{}/x">'.format
    pages = [
        (1, "https://good.org/a", link("friend.net")), (2, "http://Friend.net/b?q", link("next.net")), (3, "https://next.net", ""),
        (4, "https://bad.com/de/1", ""), (5, "https://fan.net/x", link("bad.com")), (6, None, None), (7, "no url", "<a href='/x'>"), (7, "https://www.example.org/en/12#f", None),
    ]
    got = url_trust.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in got} == {
        (1, "good.org", "/a", "org/", "allow"), (2, "friend.net", "/b", None, "allow"), (3, "next.net", "", None, "allow"),
        (4, "bad.com", "/de/1", "com/de/", "block"), (5, "fan.net", "/x", None, "block"), (6, "", "", None, "allow"),
        (7, "", "", None, "allow"), (7, "www.example.org", "/en/12", "example.org/en/1", "block"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(15)] + [(15, "http://h15.net/", '<a href="http://bad.com/">'), (16, "http://bad.com/de/", "")]
    got = url_trust.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"))
    assert got.where("verdict = 'allow'").count() == 0
    assert url_trust.judge_urls(got.limit(0)).count() == 0


def test_licences_pass_down_to_files_without_a_notice(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "print(1)"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/y.py", ""), ("a/b/z.py", "code\nLicensed under CC BY-NC 4.0.\ncode"), ("a/b/c/n.py", None), (None, "text"),
    ]
    got = {r.path: (r.licence, r.licence_from) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/x.py"] == ("MIT", "LICENSE") and got["a/b/c/y.py"] == got["a/b/c/n.py"] == ("Apache-2.0", "a/b/COPYING")
    assert got["a/b/z.py"] == ("CC-BY-NC-4.0", "a/b/z.py") and got[None] == (None, None)


def test_full_licence_texts_get_their_own_name(spark):
    texts = {name: text for name, (text,) in licences.licence_texts().items()}
    files = [(f"{name}/COPYING", text, "kept") for name, text in texts.items()]
    files += [(f"{name}/x/y/code.py", "print(1)", "kept") for name in texts]
    # made-up holders, as in real projects
    files += [(f"{name}/own/LICENSE", f"Copyright (c) 2019 Zorbleth Works\nAll rights reserved.\n\n{texts[name]}", "kept") for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")]
    files += [("open.py", "# Licensed under the GNU General Public License", "kept")]
    got = licences.scan_licences(spark.createDataFrame(files, "path string, text string, folder string")).collect()
    assert len(got) == len(files) and {r.folder for r in got} == {"kept"}
    assert {r.path: r.licence for r in got} == {path: path.split("/")[0] if "/" in path else None for path, _, _ in files}
