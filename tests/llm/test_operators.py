"""The text operators on small rows made up for these tests, against brute-force versions and by hand."""

import mmap
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sortlake.llm import (
    contamination,
    html_text,
    jaccard_join,
    language_id,
    line_templates,
    mixing,
    quality_rules,
    substring_dedup,
    token_store,
    toxicity,
)
from sortlake.llm.textarrays import text_blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string, size string"
ODD = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "one"), (4, "one"), (None, "no id at all here"),
       (5, "é 漢字 <|endoftext|> 'S it's \x00"), (6, "long " * 60_000)]


def frame(spark, rows):
    """Documents with further columns, some of whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None if i == 1 else f"s{(i or 0) % 3}", 0, "x", "y") for i, t in rows], SCHEMA)


OPERATORS = {
    "lines": line_templates.drop_template_lines,
    "passages": substring_dedup.remove_repeated_passages,
    "join": jaccard_join.link_similar_documents,
    "toxicity": lambda d: toxicity.score_toxicity(d, None),
    "rules": quality_rules.rule_ledger,
    "language": lambda d: language_id.identify_languages(d, None),
    "mixing": mixing.mix_sources,
    "tokens": lambda d: token_store.encode_documents(d, token_store.word_tokenizer_file()),
    "contamination": lambda d: contamination.find_contamination(d, d.selectExpr("doc_id AS item_id", "text").limit(0)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    found = OPERATORS[name](frame(spark, ODD)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in ODD)
    assert OPERATORS[name](frame(spark, ODD).limit(0)).count() == 0


def test_texts_are_parted_into_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, f"Text {w} of its own kind\nPosted by user{i} at home") for i, w in enumerate("abcde")]
    docs = frame(spark, rows).select("doc_id", "text").mapInArrow(counted, "doc_id long, text string")
    assert len(line_templates.drop_template_lines(docs).collect()) == len(rows)
    # Once for the lines, and once for the texts that are left.
    assert read.value == 2 * len(rows)


def test_lines_of_a_template_stay_in_the_first_document(spark):
    rows = [(i, f"Text {w} of its own kind\nPosted by user{i} on 2024-01-0{i} at home") for i, w in enumerate("abcde")]
    found = {r.doc_id: r for r in line_templates.drop_template_lines(frame(spark, rows)).collect()}
    assert found[0].text == rows[0][1]
    assert all(found[i].text == rows[i][1].split("\n")[0] and found[i].dropped_lines == 1 for i in range(1, 5))


def test_a_line_copied_once_stays_in_the_first_document(spark):
    rows = [(1, "All rights are reserved by 12 owners\nSeen by 3 people"), (2, "Its own\nAll  rights are reserved by 12 owners"),
            (3, "Seen by 4 people")]
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_template_lines(frame(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("Its own", 1), 3: (rows[2][1], 0)}


def test_a_template_is_found_after_many_other_lines_with_its_first_words(spark):
    rng = random.Random(6)
    prose = [(i, " ".join(["This page was", *("".join(rng.choices("abcdefghij", k=6)) for _ in range(9))])) for i in range(30)]
    rows = prose + [(30 + i, f"This page was written by {name} for all the readers here") for i, name in enumerate(("Ann", "Bo", "Cy", "Di"))]
    found = {r.doc_id: r.dropped_lines for r in line_templates.drop_template_lines(frame(spark, rows)).collect()}
    assert found == {i: int(i > 30) for i, _ in rows}


def test_copied_passages_are_removed_wherever_they_stand(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(5000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passages = [some(60) for _ in range(40)]
    rows = [(i, f"{some(30 + i % 7)} {passages[i % 40]} {some(50)}") for i in range(80)] + [(i, some(150)) for i in range(80, 120)]
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(frame(spark, rows)).collect()}
    assert all(found[i].removed_bytes == 0 and found[i].text == rows[i][1] for i in [*range(40), *range(80, 120)])
    assert sum(found[i].removed_bytes > 100 for i in range(40, 80)) >= 38


def test_copied_passages_without_white_space_are_removed(spark):
    rng = random.Random(7)
    some = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA6)) for _ in range(n))
    passages = [some(200) for _ in range(10)]
    rows = [(i, some(40 + i) + passages[i % 10] + some(50)) for i in range(20)]
    rows.append((20, rows[3][1]))
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(frame(spark, rows)).collect()}
    assert all(found[i].text == rows[i][1] for i in range(10))
    assert all(found[i].removed_bytes > 300 and "\ufffd" not in found[i].text for i in range(10, 20))
    assert found[20].text == ""


def similar_groups(rows):
    """Components of texts with a similarity of 0.75 or more, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similarity_join_equals_comparing_all_pairs(spark):
    rng, rows = random.Random(5), []
    for i in range(600):
        base = random.Random(i // 5)
        text = [f"w{base.randrange(40)}" for _ in range(base.randint(1, 60))]
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            text[rng.randrange(len(text))] = f"w{rng.randrange(40)}"
        rows.append((i, " ".join(text)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar_documents(frame(spark, rows)).collect()}
    assert found == similar_groups(rows)


def test_near_copies_in_repeated_rows(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[: 60 - i])) for i in range(4)] + [(9, "apart from all the others here")]
    once, twice = (sorted(map(tuple, jaccard_join.link_similar_documents(frame(spark, r)).collect())) for r in (rows, rows * 2))
    assert {c for _, _, c in once} == {0, 9} and twice == sorted(once * 2)


def test_shared_entries_are_counted_from_few_bytes():
    rng = np.random.default_rng(1)
    own = rng.integers(0, 2**64, (50, 100), np.uint64)
    own[1::2, :30] = own[::2, :30]
    keys = np.arange(50, dtype=np.int64) * 7_000_000_001
    packed = [jaccard_join._packed(own[part].ravel(), np.repeat(keys[part], 100), 3, 0) for part in (slice(0, 25), slice(25, 50))]
    assert sum(p.nbytes for p in packed) < 11 * own.size
    shared = dict.fromkeys(keys.tolist(), 0)
    table = pa.Table.from_batches(packed)
    for bucket in range(3):
        for r in jaccard_join._count_shared(table.filter(pa.compute.equal(table["bucket"], bucket))).to_pylist():
            shared[r["low"]] += r["shared"]
    assert set(shared.values()) == {30}


def test_memory_of_earlier_columns_is_given_back():
    resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
    columns = [pa.array(["x" * 1000] * 1000) for _ in range(100)]
    used = resident()
    del columns
    list(text_blocks(pa.array(["next"])))
    assert used - resident() > 50_000_000


def test_sets_that_share_many_keys_meet_once(spark):
    kind = "key long, set long, n long, left long, component long, parity array<long>, before array<long>"
    sketch = [0] * jaccard_join.SKETCH_WORDS
    known = [(k, s, 100, 100 - k, s, sketch, [*range(max(0, k - jaccard_join.KEYS_BEFORE), k)]) for k in range(10) for s in range(4)]
    met = [tuple(r) for r in jaccard_join._meetings(spark.createDataFrame(known, kind)).collect()]
    assert sorted(met) == [(a, b) for a in range(4) for b in range(a + 1, 4)]


def test_partners_of_sized_groups_take_few_jobs(spark):
    sets = spark.createDataFrame([(s, [*range(20), 100 + s], [0] * jaccard_join.SKETCH_WORDS) for s in range(6)],
                                 "set long, shingles array<long>, parity array<long>")
    groups = spark.createDataFrame([(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 2), (4, 3, 2), (5, 5, 1)], "set long, component long, size long")
    spark.sparkContext.setJobGroup("partners", "one turn")
    links, joined = jaccard_join._link_partners(sets.select("set", F.explode("shingles").alias("key")), F.col("key"), sets, groups, 1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("partners")) < 36
    assert links.count() == 6 and {r.component for r in joined.collect()} == {0}


def test_main_text_of_pages():
    page = ("<head><title>t</title></head><body><nav><a href=1>Home</a></nav><div class='ad'>Buy!</div><article><h1>A &amp; B</h1>"
            "<p>One  <b>bold</b><br>word <p>Two.<ul><li>Item</ul></article><footer>Foot</footer><script>var p='<p>'</script>")
    assert html_text.main_text(page) == "A & B\n\nOne bold word\n\nTwo.\n\nItem"
    assert [html_text.main_text(x) for x in (None, "", "<", "plain")] == ["", "", "<", "plain"]


def test_names_that_tell_a_state_hide_no_article():
    for name in ("has-sidebar", "comments-open", "no-footer page"):
        assert html_text.main_text(f"<body><div class='{name}'><p>One two.</p><div class='site-footer'>Foot</div></div>") == "One two."


def test_a_nul_character_is_part_of_its_word(spark):
    found = quality_rules.rule_ledger(frame(spark, [(1, "a\x00b c")])).collect()[0]
    assert (found.n_words, found.word_chars) == (2, 4)


def test_toxicity_tolerates_gaps_and_leaves_clean_texts():
    # Invented words; the "insults" are nonsense.
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioustrn", k=rng.randint(2, 7))) for _ in range(800)]
    some = lambda bad: " ".join(rng.choices(words, k=40) + ["zorgkwap", "fligzbix"] * bad)
    labels = [i % 5 == 0 for i in range(400)]
    machine = toxicity.fit([some(t) for t in labels], labels, 0.2)
    score = lambda t: machine.of_texts(next(toxicity.text_blocks(toxicity.pa.array([t]))))[0]
    assert all(score(some(False)) < 0.5 <= score(some(True)) for _ in range(50))
    assert score(some(False) + " zor-gkwap fl.igzbix") > 0.5


def test_contamination_by_broadcast_and_by_join(spark):
    item = "Alpha beta, gamma delta! epsilon zeta eta theta iota kappa lambda"
    rows = [(1, f"x y {item.upper()} z"), (2, item.replace("zeta", "nought")), (3, "a short, one"), (4, None)]
    items = spark.createDataFrame([(7, item), (8, "SHORT one"), (9, None)], "item_id long, text string")
    one, two = (contamination.find_contamination(frame(spark, rows), items, m).collect() for m in (100, 1))
    assert sorted(map(str, one)) == sorted(map(str, two))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in one} == {1: (14, 11, 1), 2: (11, 0, 0), 3: (3, 2, 1), 4: (0, 0, 0)}
    assert [r.doc_id for r in contamination.decontaminate(frame(spark, rows), items).collect()] == [2, 4]


def test_rows_without_an_own_id_are_decontaminated_by_their_text(spark):
    items = spark.createDataFrame([(7, "one two three"), (8, "four five")], "item_id long, text string")
    docs = frame(spark, [(None, "has one two three"), (None, "clean"), (1, "four five"), (1, "clean as well"), (2, None)])
    for most in (100, 1):
        assert sorted(str(r.text) for r in contamination.decontaminate(docs, items, most).collect()) == ["None", "clean", "clean as well"]


def test_benchmark_items_without_an_id_are_searched_for(spark):
    items = spark.createDataFrame([(None, "one two three"), (8, "four five")], "item_id long, text string")
    docs = frame(spark, [(1, "has one two three"), (2, "one two three four five"), (3, "clean")])
    for most in (100, 1):
        found = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in contamination.find_contamination(docs, items, most).collect()}
        assert found == {1: (3, 0, True), 2: (5, 1, True), 3: (0, 0, False)}


def test_short_lines_go_as_exact_copies_only(spark):
    docs = frame(spark, [(i, f"Read more\nPage {i}\n\nown{i}") for i in range(1, 6)])
    found = {r.doc_id: r.text for r in line_templates.drop_template_lines(docs).collect()}
    assert found == {1: "Read more\nPage 1\n\nown1", **{i: f"Page {i}\n\nown{i}" for i in range(2, 6)}}


def test_rules_and_ablation(spark):
    text = "a b c a b c\nx\nx\n" + " ".join(f"w{i}" for i in range(60))
    ledger = quality_rules.rule_ledger(frame(spark, [(1, text), (2, "# é"), (3, "a b c " * 40)]))
    found = {r.doc_id: r for r in ledger.collect()}
    assert (found[1].n_words, found[1].n_dup_lines, found[1].n_repeat_words, found[1].failed_rules) == (68, 1, 6, 0)
    assert (found[2].word_chars, found[2].n_symbols) == (2, 1)
    only = {r.rule: r.removed_by_it_alone for r in quality_rules.ablation(ledger, "base").collect()}
    assert only == {"too_short": 1, "repeated_phrases": 1}


def test_language_of_held_out_texts(spark):
    # Invented languages with letters of their own.
    rng = random.Random(3)
    some = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, some("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train(docs.where("doc_id < 80"))
    found = language_id.identify_languages(docs, network).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and 0.5 < r.score <= 1 for r in found)


def test_rare_languages_are_learned(spark):
    rows = [(i, "some text", "rare" if i == 700 else f"frequent{i % 2}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train(docs, max_rows=20).languages == ["frequent0", "frequent1", "rare"]


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 30), f"s{i % 5}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        assert max(r.copies for r in own) <= 2
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * sum(r.size for r in found)) < 1
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in found)


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a b", "s", i, str(i), i, "k") for i in range(20)],
                                 "doc_id long, text string, source string, size long, col string, `a.b` long, _key string")
    assert all(r["_key"] == "k" and r["a.b"] == r.doc_id for r in mixing.mix_sources(docs).collect())
    found = mixing.mixed_documents(docs).collect()
    assert found and all(r["size"] == r.doc_id == int(r["col"]) == r["a.b"] and r["_key"] == "k" for r in found)


def test_words_are_encoded_as_in_whole_texts():
    tokenizer, rng = Tokenizer.from_file(token_store.word_tokenizer_file()), random.Random(3)
    signs = ["a", "x", "Q", "\u00c9", "\u00df", "\u0130", "\u01c5", "\u0301", "\u4e2d", "\ufb01", "\u00bd", "0", "1", ".", ",", "%%", "'s", "'", "<", "|",
             ">", "-", " ", " ", "\n", "\0", "\u00a0", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(3000)] + [None]
    words = token_store.WordTokens(tokenizer, 2)
    for block in text_blocks(pa.array(texts), 5000):
        ids, size = words.encode(block)
        for i, own in enumerate(np.split(ids, np.cumsum(size)[:-1])):
            text = texts[block.first_row + i] or ""
            assert own.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_token_store_round_trip(spark):
    tokenizer = Tokenizer.from_file(token_store.word_tokenizer_file())
    rows = [(9, "Hello, World. It's x.. y"), (8, "10,000.5 a0 0 b0. <|endoftext|> <|ENDOFTEXT|> É. #a."), *((i, t) for i, t in ODD if i is not None and i != 4)]
    expected, start = [], 0
    for i, t in sorted(rows):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    found = token_store.encode_documents(frame(spark, rows), token_store.word_tokenizer_file()).collect()
    assert sorted(map(tuple, found)) == expected
    ids = np.random.default_rng(1).integers(0, 1 << 32, 200_000, dtype=np.uint32)
    assert (token_store.unpack_ids(*token_store.pack_ids(ids)) == ids).all()
