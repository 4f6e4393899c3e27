"""Licences, line quality, languages, fluency, web archives and the whole pipeline."""

from __future__ import annotations

import hashlib
import pathlib
import random
import textwrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termsift.llm import languages, licenses, masked_model, quality, warc
from termsift.llm.license_texts import MIT

from .conftest import ODD_TEXTS, PROSE, documents


def test_license_notices_and_texts(spark, odd, none):
    known = licenses.known_licenses(spark)
    rows = [(1, f"{PROSE}\nthis work is licenced under the GNU General Public Licence, Version 3\n{PROSE}"),
            (2, f"Copyright (c) 2020 Somebody\n\n{MIT.upper()}"), (3, "Licensed under nothing."), (4, "\n" * 99 + "released under MIT"),
            (5, PROSE + " Licensed under the MIT License.")]
    found = {(r.doc_id, r.license_id, r.whole_text) for r in licenses.scan(documents(spark, rows), known).collect()}
    assert found == {(1, "GPL-3.0", False), (2, "MIT", True), (4, "MIT", True), (4, "MIT", False)}
    assert licenses.scan(odd, known).collect() == [] == licenses.scan(none, known).collect()


def test_long_licenses_and_standard_headers(spark):
    known = licenses.known_licenses(spark)
    folder = pathlib.Path(licenses.__file__).with_name("license_files")
    texts = {i: (path.stem, path.read_text()) for i, path in enumerate(sorted(folder.glob("*.txt")))}
    rows = [(i, text) for i, (_, text) in texts.items()]
    rows += [(100, texts[1][1].split("APPENDIX")[0]), (101, f'{PROSE}\nLicensed under the Apache License, Version 2.0 (the "License");\n{PROSE}'),
             (102, texts[4][1].split("the exclusion of warranty")[0])]
    found = {(r.doc_id, r.license_id) for r in licenses.scan(documents(spark, rows), known).where("whole_text or doc_id = 101").collect()}
    assert found == {(i, name) for i, (name, _) in texts.items()} | {(100, "Apache-2.0"), (101, "Apache-2.0")}
    header = texts[5][1].split("How to Apply")[1].split("<name of author>\n")[1].split("Also add")[0]
    assert {r.license_id for r in licenses.scan(documents(spark, [(1, header)]), known).collect()} == {"GPL-3.0"}


def test_line_breaks_do_not_hide_a_license(spark):
    known = licenses.known_licenses(spark)
    texts = {path.stem: path.read_text() for path in pathlib.Path(licenses.__file__).with_name("license_files").glob("*.txt")}
    wrapped = [(name, shape(text)) for name, text in texts.items() for shape in (
        lambda t: textwrap.fill(t, 60), lambda t: textwrap.fill(t, 79), lambda t: " ".join(t.split()),
        lambda t: "\n\n".join(" ".join(p.split()) for p in t.split("\n\n")))]
    wrapped += [("MIT", f"Copyright (c) 2020 Some Body {' '.join(MIT.split())}"), ("MIT", textwrap.fill(f"© 2020 Some Body\n{MIT}", 500))]
    changed = [(name, text.replace(" any ", " no ", 1)) for name, text in wrapped]
    found = licenses.scan(documents(spark, list(enumerate(text for _, text in wrapped + changed))), known).where("whole_text")
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(wrapped)]


def test_menus_and_notices_of_a_site_are_removed():
    for line in ("Home About Contact Products News Login Register", "Home / News / Sport / Contact", "← Previous   Next →",
                 "Copyright 2020 Example Inc.", "Alle Rechte vorbehalten."):
        assert quality.line_fault(line)
    for line in ("Contact", "We went home.", "About the next shop in town", "The copyright of 2020 is theirs."):
        assert quality.line_fault(line) is None


def test_lost_words_are_counted_like_all_words(spark):
    prose = "\n".join(f"Sentence{i} has{i} own{i} words{i}, here." for i in range(12))
    menu = "Home | News |\u00a0" + "\u00a0".join("|" * 29)  # no-break spaces keep words together
    row = quality.clean(documents(spark, [(1, f"{prose}\n{menu}")])).first()
    assert row.kept and row.n_removed_words == len(menu.encode().split()) and row.n_words == 60 + row.n_removed_words


def test_a_mention_in_a_long_line_is_no_boilerplate(spark):
    article = " ".join(f"Sentence{i} has{i} own{i} words{i}, here." for i in range(12)) + " They read the privacy policy."
    row = quality.clean(documents(spark, [(1, article)])).first()
    assert row.kept and row.clean_text == article
    assert quality.line_fault("Read our privacy policy and our terms of service before you use this site.") == "boilerplate"


def test_line_faults():
    assert quality.line_fault(PROSE) is None and quality.line_fault("  ") is None and quality.line_fault("Short title") is None
    for line, fault in {"Home | News | Sport | Contact": "navigation", "a### b$$$ c%%% d&&& e###": "symbols",
                        "BUY THIS NOW OR NEVER!!": "capitals", "spam spam spam spam spam spam": "repetition",
                        "one two three four five six seven eight nine ten eleven twelve thirteen": "punctuation",
                        "All rights reserved.": "boilerplate"}.items():
        assert quality.line_fault(line) == fault


def test_quality_of_documents(spark, odd, none):
    prose = "\n".join(f"Sentence{i} has{i} own{i} words{i}, here." for i in range(12))
    menu = "\n".join(f"Home | Page {i} | Contact | Help" for i in range(30))
    rows = [(1, prose), (2, f"{prose}\nHome | News | Help"), (3, f"{prose}\n{menu}"), (4, "one two three " * 40)]
    found = {r.doc_id: r for r in quality.clean(documents(spark, rows)).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, True, False, False] and found[4].base_failed
    assert found[1].clean_text == found[2].clean_text == prose
    assert found[4].n_repeat_words == 120 and found[3].n_dup_lines == 0 and found[1].n_symbols == 0
    assert found[1].word_chars == len(prose.replace(" ", "").replace("\n", ""))
    rows = quality.clean(odd).collect()
    assert len(rows) == len(ODD_TEXTS) and not any(r.kept for r in rows if not r.text)
    assert quality.clean(none).collect() == []


def test_repeated_words_by_brute_force():
    dice = random.Random(6)
    for _ in range(200):
        words = [dice.choice("abc").encode() for _ in range(dice.randint(0, 25))]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        assert quality.repeated_words(words) == len(inside)


def test_languages_of_held_out_documents(spark, odd, none):
    # Invented sentences: words drawn from a short list for each language.
    lists = {"en": "the of and that with from this have which water house", "de": "der und nicht eine werden durch Haus Wasser schön",
             "fr": "les des une dans pour avec être maison était où"}
    dice = random.Random(8)
    draw = lambda lang, n: " ".join(dice.choice(lists[lang].split()) for _ in range(n))
    rows = [(i, draw(lang, 30), lang) for i in range(150) for lang in [dice.choice(list(lists))]]
    docs = spark.createDataFrame(rows + [(200, "1234 !?", "en"), (201, None, None)], "doc_id long, text string, lang string")
    model = languages.train(docs)
    found = {r.doc_id: r for r in languages.identify(docs, model).withColumn("held_out", languages.held_out(F.col("doc_id"))).collect()}
    tested = [found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out]
    assert len(tested) > 15 and all(tested)
    assert found[200].lang_pred == found[201].lang_pred == "und" and found[201].score == 0
    both = languages.mixture(draw("de", 60) + " " + draw("fr", 30), list(model), __import__("numpy").stack(list(model.values())))
    assert [lang for lang, _ in both] == ["de", "fr"] and 0.5 < both[0][1] < 0.8
    assert len(languages.identify(odd, model).collect()) == len(ODD_TEXTS)
    assert languages.train(none) == {} and languages.identify(none, {}).collect() == []


def test_fluency_prefers_words_in_their_place(spark, odd, none):
    dice = random.Random(9)
    sentence = lambda: " ".join(f"{a} likes {b} ." for a, b in zip(dice.choices(["ann", "bob", "eve"], k=20), dice.choices(["tea", "milk"], k=20)))
    rows = [(i, sentence()) for i in range(400)]
    for i, text in rows[:20]:
        words = text.split()
        dice.shuffle(words)
        rows.append((1000 + i, " ".join(words)))
    found = {r.doc_id: r for r in masked_model.fluency(documents(spark, rows).coalesce(2)).collect()}
    assert all(found[i].per_word > found[1000 + i].per_word for i in range(20))
    rows = masked_model.fluency(odd).collect()
    assert len(rows) == len(ODD_TEXTS) and {r.per_word for r in rows if r.doc_id in (3, 4, 5)} == {None}
    assert masked_model.fluency(none).collect() == []


def test_fluency_counts_every_word_on_its_own(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i * 5000, i * 5000 + 5000))) for i in range(60)] + [(60, "w7 w7")]
    packed = masked_model.packs(documents(spark, rows).coalesce(2)).withColumn("pack", F.monotonically_increasing_id())
    counts = {r.n: r["count"] for r in masked_model.vocabulary(packed).groupBy("n").count().collect()}
    assert counts == {1: 299_999, 3: 1}


def test_fluency_knows_the_surroundings_of_rare_words(spark):
    dice = random.Random(5)
    names, acts = [f"n{i}" for i in range(3000)], [f"v{i}" for i in range(3000)]  # invented words
    text = lambda a, b: " ".join(f"the {dice.choice(a)} will {dice.choice(b)} ." for _ in range(20))
    rows = [(i, text(names, acts)) for i in range(1500)] + [(2000 + i, text(acts, names)) for i in range(20)]
    found = {r.doc_id: r.per_word for r in masked_model.fluency(documents(spark, rows).coalesce(2)).collect()}
    assert max(found[2000 + i] for i in range(20)) < min(found[i] for i in range(1500))


def test_fluency_learns_from_every_word_once():
    lengths = [0, 1, 2, 7, 30]
    times = sum(masked_model.masked(lengths, turn).astype(int) for turn in range(masked_model.ROUNDS))
    assert times.tolist() == [1] * sum(lengths)


def test_archives_round_trip(spark):
    page = "<p>" + "text " * 40 + "</p>"
    rows = [(5, "http://a/\r\nX: y", page), (3, None, page), (9, "http://b", page), (1, "http://c", "short"), (2, "http://d", "short"),
            (4, "http://é", None), (None, "http://e", page), (6, "http://f", "\r\n\r\n" + "é🎉" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    found = {r.page_id: r for r in warc.read(warc.write(pages.repartition(2))).collect()}
    assert len(found) == len(rows)
    for i, url, html in rows:
        payload, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if i in (5, 9) else ("response", None))
        assert r.payload == (None if i in (5, 9) else payload)
        assert r.url == (url and url.replace("\r\n", "%0D%0A"))
    assert warc.read(warc.write(pages.limit(0))).collect() == []


def test_reader_refuses_wrong_records(scratch_dir):
    good = warc.record(1, "http://a", b"payload", hashlib.sha256(b"payload").hexdigest(), "2020-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"payload"
    for bad in (good[:-1], good.replace(b"payload", b"PAYLOAD"), b"GET / HTTP/1.1\r\n\r\n"):  # deliberately damaged
        with pytest.raises(ValueError):
            warc.parse(bad)
    path = f"{scratch_dir}/a.warc.zst"
    assert warc.write_archive(path, iter([good] * 5)) == 5
    assert list(warc.read_archive(path)) == [good] * 5


def test_pipeline_stages_bear_odd_rows(spark, odd, none):
    for docs in (odd, none):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert stage(spark, docs, "").count() <= len(ODD_TEXTS)


def test_pipeline_keeps_one_of_each_text(spark, scratch_dir):
    dice = random.Random(10)
    syllables = ["ba", "co", "di", "fu", "ge", "ha", "li", "mo", "nu", "pe"]
    text = lambda: "\n".join(" ".join("".join(dice.choices(syllables, k=3)) for _ in range(12)) + "." for _ in range(20))
    clean = [(i, text()) for i in range(60)]
    rows = clean + [(100, clean[0][1]), (101, clean[1][1].replace(" ", "  ")), (102, "### " * 90), (103, None)]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").collect()} == {*range(60)} - {1} | {101}


def test_archives_of_other_writers(spark, scratch_dir):
    def made_up(kind, block, **more):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "Content-Length": len(block), **more}
        return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"

    records = [made_up("warcinfo", b"software: x\r\n"), made_up("request", b"GET / HTTP/1.1\r\n\r\n"),
               made_up("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody", **{"WARC-Payload-Digest": "sha1:ABC"}),
               made_up("revisit", b"HTTP/1.1 200 OK\r\n\r\n", **{"WARC-Refers-To": "<urn:uuid:response>"})]
    warc.write_archive(f"{scratch_dir}/b.warc.zst", iter(records))
    response, revisit = warc.read(spark.createDataFrame([(f"{scratch_dir}/b.warc.zst",)], "path string")).collect()
    assert (response.page_id, response.record_id, bytes(response.payload), response.payload_bytes) == (None, "<urn:uuid:response>", b"body", 4)
    assert response.payload_digest == hashlib.sha256(b"body").hexdigest()
    assert (revisit.refers_to_id, revisit.payload, revisit.payload_digest) == ("<urn:uuid:response>", None, None)
    for damaged in (b"", b"WARC/1.0\r\n\r\n", records[2][:-5], b"WARC/1.0\r\nno colon\r\n\r\nx\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.parse(damaged)


def test_a_table_delivered_twice_gives_each_text_once(spark, scratch_dir):
    distinct = lambda i: " ".join(f"word{i}x{j}" for j in range(60)) + "."
    docs = documents(spark, [(i, distinct(i)) for i in range(20)] + [(50, distinct(3)), (None, distinct(99))])
    once = corpus_pipeline.distinct_texts(spark, docs, scratch_dir).collect()
    twice = corpus_pipeline.distinct_texts(spark, docs.unionByName(docs), scratch_dir).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice)) and len(once) == 21
