import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmine.llm.alignment import agreement, alignments, byte_names


def texts():
    rng = random.Random(1)
    words = ["the", "reader's", "ünïcödé", "日本語です", "🙂🙃", "x1234", "  ", "\n\n", "\t", "re-tokenized", "ﬁ", "don't", " ", "　", "<|endoftext|>", "<s>", "Привет", "é"]
    out = [None, "", " ", "a", "under▁line", "  lead", "trail  ", "x" * 900, "日本語" * 200, "\r\n a", "the end", "the end"]
    return out + [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(40)]


def expected(rows):
    """Groups and links from comparing every token of one tokenizer with every token of the other."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = byte_names()
    out, held = [], Counter()
    for text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(names[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            out.append(([], [], "", 0, Counter()))
            continue
        spans = []
        for ids, parts in ((a, bytes_a), (b, bytes_b)):
            at = 0
            spans.append([(i, at, at := at + len(p)) for i, p in zip(ids, parts)])
        links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        held.update(links.keys())
        out.append((a, b, ";".join(groups), len(groups), links))
    top = Counter()
    for (i, _), n in held.items():
        top[i] = max(top[i], n)
    return [(len(a), len(b), n, links.total(), groups, sum(k for p, k in links.items() if held[p] == top[p[0]]), sum(k * held[p] for p, k in links.items())) for a, b, groups, n, links in out]


def test_alignment_equals_a_comparison_of_all_tokens(spark):
    rows = texts()
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(rows)], "doc_id long, text string, n_a int")
    want = {(i, *w) for i, w in enumerate(expected(rows))}
    assert sum(w[1] > 0 for w in want) > 40
    for size, most in ((1 << 16, 1 << 20), (50, 1 << 20), (7, 40)):  # whole texts, ranges, and ranges within words
        got = agreement(alignments(frame, range_size=size), most).collect()
        assert {(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got} == want and len(got) == len(rows)


def test_no_texts(spark):
    assert agreement(alignments(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
