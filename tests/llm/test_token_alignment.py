"""Token alignment against a plain reading, document by document and byte by byte."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsekit.llm import token_alignment
from lapsekit.session import scratch_path
from tests.llm.helpers import SCHEMA, odd_documents

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_BPE_FILE))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))


def made_up_texts(n: int) -> list[str]:
    """Texts strung together from characters and control strings that tokenizers treat in odd ways."""
    rng = random.Random(8)
    parts = [" ", " ", "  ", "\n", "\t", "the", "ing", "é", "日本", "🙂", " ", "1", "23", ".", "'s", "<|endoftext|>", "</s>", "<0x41>", "\r\n", "​", "\x1c", "\x00", "===", "straße"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(n)]


def token_spans(sizes: list[int]) -> list[tuple[int, int]]:
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends))


def plain_results(texts: dict[int, str | None], tokenizers) -> dict[int, tuple]:
    first, second = tokenizers
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
    found = {}
    for key, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found[key] = [], [], [], ""
            continue
        a_spans, b_spans = token_spans(list(map(len, a_bytes))), token_spans(list(map(len, b_bytes)))
        links = [(i, j) for i, (p, q) in zip(a, a_spans) for j, (r, s) in zip(b, b_spans) if p < s and r < q]
        ends = sorted({q for _, q in a_spans} & {s for _, s in b_spans})
        groups = [
            ",".join(str(i) for i, (_, q) in zip(a, a_spans) if start < q <= end) + "|" + ",".join(str(j) for j, (_, s) in zip(b, b_spans) if start < s <= end)
            for start, end in zip([0, *ends], ends)
        ]
        found[key] = a, b, links, ";".join(groups)
    counts = Counter(link for *_, links, _ in found.values() for link in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return {
        key: (len(a), len(b), groups.count("|"), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for key, (a, b, links, groups) in found.items()
    }


@pytest.mark.parametrize("max_shared_pairs", [0, 40, 1_000_000])
def test_alignment_equals_a_plain_reading(spark, tokenizers, max_shared_pairs):
    rows = [(i, t, 0, 0.0, None) for i, t, *_ in odd_documents() if t is None or len(t) < 10_000]
    rows += [(1000 + i, t, 0, 0.0, None) for i, t in enumerate([*made_up_texts(300), "an ▁ in a text", "x" * 3000])]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = token_alignment.align_documents(docs, scratch_path(spark, "alignment"), max_shared_pairs=max_shared_pairs).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in got} == plain_results({i: t for i, t, *_ in rows}, tokenizers)


def test_cuts_lie_where_both_tokenizers_cut(tokenizers):
    first, second = tokenizers
    for text in made_up_texts(3000):
        words = token_alignment.spaced_words(text)
        assert " ".join(words) == text
        assert [i for w in words for i in first.encode(" " + w, add_special_tokens=False).ids] == first.encode(" " + text, add_special_tokens=False).ids
        assert [i for w in words for i in second.encode(w)] == second.encode(text)


def test_empty_table_null_ids_and_repeated_rows(spark):
    empty = token_alignment.align_documents(spark.createDataFrame([], SCHEMA), scratch_path(spark, "alignment"))
    assert empty.count() == 0 and empty.schema["doc_id"].dataType.simpleString() == "bigint"
    rows = [(None, "same words", 0, 0.0, None), (None, "same words", 0, 0.0, None), (2**60 + 1, "", 0, 0.0, None)]
    got = token_alignment.align_documents(spark.createDataFrame(rows, SCHEMA), scratch_path(spark, "alignment")).collect()
    assert sorted((r["doc_id"] or 0, r["n_groups"], r["count_sum"]) for r in got) == [(0, 2, 4), (0, 2, 4), (2**60 + 1, 0, 0)]
