"""Conversation repair, token alignment and exact duplicates against plain versions on rows made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from runlife.llm import exact_copies, token_alignment, turn_repair

SPACES = "[\x20\x09-\x0D]"


def _made_up_turns() -> list[tuple]:
    """Invented chat turns: well-formed, damaged, repeated, with nulls and odd roles, and one long conversation."""
    rng = random.Random(11)
    texts = ["Hello there.", "Why?", "no end", "", " \t", "Yes!", None, "Wait. ", "漢字。"]
    rows = [(c, rng.choice([*range(6), None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(texts)) for c in range(120) for _ in range(rng.randint(1, 7))]
    rows += [(None, 1, "user", "Hi."), (500, 2**40, "user", "Far.")]
    return rows + [(1000, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(25_000) if i % 5000 != 7]


NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair: every choice is tried, for turns given as (role, fault)."""

    @functools.cache
    def best(i: int, state: str, inserted: int) -> tuple[float, str]:
        found = [(0, "")] if i == len(turns) and state in ("", "a") else [(float("inf"), "")]
        options = [("I", 2, state + r, i) for r in "ua"] if inserted < 3 else []
        if i < len(turns):
            role, fault = turns[i]
            options.append(("D", 3, None, i + 1))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options += [("K", extra, state + role[:1], i + 1), *(("R", 2 + extra, state + r, i + 1) for r in "ua")]
        for letter, cost, step, at in options:
            to = state if step is None else NEXT.get((state, step[len(state) :]))
            if to is not None:
                more, letters = best(at, to, inserted + 1 if letter == "I" else 0)
                found.append((cost + more, letter + letters))
        return min(found)

    return best(0, "", 0)


def test_repairs_are_the_cheapest(spark):
    rows = _made_up_turns()
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, fault string, copy int").repartition(4)
    got = {r.conv_id: r for r in turn_repair.repair_summary(turns).collect()}
    edits = {}
    for r in turn_repair.repair_edits(turns).collect():
        edits.setdefault(r.conv_id, []).append(r)
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    assert got.keys() == edits.keys() == conversations.keys()
    for conv_id, stored in conversations.items():
        summary, steps, seen, faults = got[conv_id], sorted(edits[conv_id], key=lambda r: r.step), set(), []
        for _, _, role, text in sorted(stored):
            body = re.sub(SPACES, "", text.decode())
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
            seen.add((role, text))
        counts = Counter(faults)
        assert (summary.blank, summary.duplicate, summary.truncated) == (counts["blank"], counts["duplicate"], counts["truncated"])
        numbers = {turn for known, turn, _, _ in stored if known}
        assert summary.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert "".join(r.edit for r in steps) == summary.audit
        repaired = [r for r in steps if r.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in repaired))
        assert summary.repaired_sha256 == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in repaired).encode()).hexdigest()
        if len(stored) < 100:
            roles = [role.decode() for _, _, role, _ in sorted(stored)]
            assert (summary.cost, summary.audit) == _cheapest(list(zip(roles, faults, strict=True)))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert turn_repair.repair_summary(none).collect() == turn_repair.repair_edits(none).collect() == []


def _texts() -> list[str | None]:
    rng = random.Random(12)
    parts = ["the ", "token", "isation", "  ", "\n", "é", "漢字", "🙂", "1234", "!?", "'s", "\t", "\x00", "<|endoftext|>", "</s>"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    return [*made, *made[:20], None, "", " ", "▁", "a▁b", "ab" * 3000, "漢" * 2000, "x y " * 4000]


def _documents(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string, run int").repartition(5)


def test_alignment_equals_a_plain_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    side_a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE))
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups, count = {}, Counter()
    for i, text in enumerate(_texts()):
        groups[i] = []
        if not text or "▁" in text:  # the piece model gives this character back as a space
            continue
        a, b = side_a.encode(f" {text}", add_special_tokens=False), side_b.encode(text)
        sizes_b = [1 if side_b.is_byte(i) else len(side_b.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        # A byte-level token has one character for each byte.
        places_a = {end: n + 1 for n, end in enumerate(itertools.accumulate(map(len, a.tokens)))}
        places_b = {end: n + 1 for n, end in enumerate(itertools.accumulate(sizes_b))}
        from_a = from_b = 0
        for end in sorted(places_a.keys() & places_b.keys()):
            groups[i].append((a.ids[from_a : places_a[end]], b[from_b : places_b[end]]))
            from_a, from_b = places_a[end], places_b[end]
        count.update({pair for group in groups[i] for pair in itertools.product(*group)})
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    rows = token_alignment.align_tokens(_documents(spark)).collect()
    assert len(rows) == len(groups)
    for row in rows:
        own = groups[row.doc_id]
        links = [pair for a, b in own for pair in itertools.product(a, b)]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links))
        assert (row.n_best, row.count_sum) == (sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links))
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if own else "")


def test_exact_duplicates_equal_a_plain_grouping(spark):
    texts = [*_texts(), " x y " * 4000, "xy" * 4000, *["same text"] * 500, "sametext ", None]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, digest string, run int").repartition(7)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(SPACES, "", text or ""), []).append((-len(text or ""), i))
    want = {(i, min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(text.encode()).hexdigest()) for text, group in groups.items() for _, i in group}
    for fan in (2, 16):  # three rounds of two runs, and one of all
        rows = exact_copies.exact_duplicates(docs, fan).collect()
        assert len(rows) == len(texts) and set(map(tuple, rows)) == want


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.exact_duplicates(none).collect() == token_alignment.align_tokens(none).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (3, "ab"), (3, "ab"), (None, None)], "doc_id long, text string")
    got = sorted(exact_copies.exact_duplicates(odd).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert list(map(tuple, got)) == [(3, None, 3, False), (3, None, 3, False), (None, None, 1, True), (None, None, 3, True)]
