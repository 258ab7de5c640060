"""The jobs over whole tables, against slow versions that look at every pair, position or character."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re
import string
import tempfile
import zlib
from fractions import Fraction

import pytest

from mailsieve.llm import jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def edited(words: list[str], r: random.Random, n: int) -> list[str]:
    out = list(words)
    for i in r.sample(range(len(out)), n):
        out[i] = r.choice(["kept", "lost", "found"])
    return out


def made_up_texts() -> list[str | None]:
    """Texts with copies that differ in more and more words, passages in common, and odd ones."""
    r = random.Random(11)
    prose = lambda n: ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(n)]
    out: list[str | None] = [None, "", " \t\n", "one", "one", "12 34", "漢字 かな", "tie tie tie"]
    shared = prose(90)
    for _ in range(6):
        base = prose(r.randint(80, 300))
        out += [" ".join(edited(base, r, n)) for n in (0, 0, 1, 2, 4, 9, 30)]
        out.append("\n".join(prose(20) + shared[r.randint(0, 20):] + prose(20)))
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def root(spark, texts) -> str:
    folder = tempfile.mkdtemp(prefix="documents-")
    rows = [(i, t, "xx" if i % 5 else None, [None, "b", "a", "ä", "a"][i % 5 if i % 3 else 0], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(
        f"{folder}/documents.parquet")
    return folder


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def shingles(text: str | None) -> collections.Counter:
    words = WORDS.findall(text or "")
    return collections.Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0)))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, root, texts):
    bags, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        both = (bags[a] & bags[b]).total()
        if both and both / (bags[a] | bags[b]).total() >= 0.8 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(jobs.near_duplicate_documents(spark, root))
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert all(r["kept"] == (group[i] == i) for i, r in got.items())
    assert 6 < len(texts) - len(set(group.values())) < len(texts) - 10


def test_exact_duplicates(spark, root, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = collections.defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    got = by_id(jobs.exact_duplicates(spark, root))
    assert {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in got.items()} == {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in normal.items()}


def test_passages_of_earlier_documents(spark, root, texts):
    words = {i: WORDS.findall(t or "") for i, t in texts.items()}
    seen, want = set(), {}
    for i, own in sorted(words.items()):
        windows = [tuple(own[k:k + 50]) for k in range(len(own) - 49)]
        covered = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = (len(own), len(covered), sha(" ".join(w for k, w in enumerate(own) if k not in covered)))
    got = by_id(jobs.documents_without_repeated_passages(spark, root))
    assert {i: (r["n_words"], r["n_removed"], r["kept_sha256"]) for i, r in got.items()} == want


def test_strings_that_occur_anywhere_else(spark, root, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = collections.Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    got = by_id(jobs.documents_without_repeated_strings(spark, root))
    for i, d in data.items():
        covered = {k + j for k in range(len(d) - 399) if times[d[k:k + 400]] > 1 for j in range(400)}
        spans = sum(k - 1 not in covered for k in covered)
        assert tuple(got[i])[:4] == (i, len(d), len(covered), spans)
        assert got[i]["kept_sha256"] == sha(bytes(b for k, b in enumerate(d) if k not in covered))


def test_targets_of_the_mix(spark, root, texts):
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    size = {i: len(WORDS.findall(t or "")) for i, t in texts.items()}
    total = collections.Counter()
    for i, s in source.items():
        total[s] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: Fraction(k % 3 + 1) for k, s in enumerate(order)}
    target, free, left = {}, set(order), Fraction(sum(total.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * total[s]}
        target |= share if not above else {s: Fraction(3 * total[s]) for s in above}
        left -= sum(3 * total[s] for s in above)
        free = free - above if above else set()
    got = by_id(jobs.mixed_documents(spark, root))
    taken = collections.Counter()
    for i, r in got.items():
        assert (r["size"], r["source_size"]) == (size[i], total[source[i]]) and 0 <= r["taken"] <= 3 * size[i]
        assert r["target"] == pytest.approx(float(target[source[i]]))
        taken[source[i]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_held_out_documents_and_packed_ids(spark, root, texts):
    from tokenizers import Tokenizer

    got = by_id(jobs.document_languages(spark, root))
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[i] or "")) for i, r in got.items())
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    held = collections.Counter()
    for r in jobs.packed_documents(spark, root).collect():
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert (len(piece), r["doc_tokens"]) == (r["length"], len(ids[r["doc_id"]]))
        assert r["ids_crc32"] == zlib.crc32(b"".join(k.to_bytes(4, "little") for k in piece))
        held[r["doc_id"]] += r["length"]
    assert held == {i: len(x) for i, x in ids.items()}


VALUE = set(string.ascii_letters + string.digits + "+/_.=-")


def run_length(text: str, start: int, letters) -> int:
    return sum(1 for _ in itertools.takewhile(letters.__contains__, text[start:]))


def assignment(text: str, at: int) -> tuple[int, int] | None:
    """End and value length of an assignment that starts at ``at``, read character by character."""
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if text[at:at + len(name)].lower() == name:
            k = at + len(name)
            k += text[k:k + 1] in ('"', "'")
            k += run_length(text, k, " ")
            if text[k:k + 1] not in (":", "="):
                return None
            k += 1 + run_length(text, k + 1, " ")
            k += text[k:k + 1] in ('"', "'")
            n = run_length(text, k, VALUE)
            return (k + n, n) if n else None
    return None


def slow_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for order, kind in enumerate(("assign", "access", "hex")):
        at = 0
        while at < len(text):
            end = enough = 0
            if kind == "assign" and (m := assignment(text, at)):
                end, enough = m[0], m[1] >= 12
            elif kind == "access" and text.startswith("AKIA", at) and (n := run_length(text, at + 4, string.ascii_uppercase + string.digits)):
                end, enough = at + 4 + n, n >= 14
            elif kind == "hex" and (n := run_length(text, at, "0123456789abcdef")):
                end, enough = at + n, n >= 16
            if enough:
                found.append((at, order, kind, end))
            at = max(end, at + 1)
    return sorted(found)


def test_secrets_equal_a_scan_by_character(spark):
    """Texts are random pieces of made-up assignments; none is a real credential."""
    r, folder = random.Random(2), tempfile.mkdtemp(prefix="secrets-")
    pieces = ["password", "PassWd", "secret", "TOKEN", "api_key", "apiKey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAAKIA", "é", "\n",
              "0123456789ABCD", "abcdef012345", "deadbeef", "xyz/+_.-", "hunter", "K", "ſecret"]
    texts = {i: "".join(r.choices(pieces, k=r.randint(0, 60))) for i in range(400)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = by_id(jobs.document_secrets(spark, folder))
    for i, text in texts.items():
        spans = slow_spans(text)
        kinds = [kind for _, _, kind, _ in spans]
        assert tuple(got[i])[1:4] == tuple(kinds.count(k) for k in ("assign", "access", "hex")), text
        assert got[i]["base_sha256"] == sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)), text
