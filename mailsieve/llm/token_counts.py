"""Word-piece counts of documents without building the pieces.

Greedy longest-match tokenization takes the longest vocabulary piece at the start of
what is left of a word. Scanning back after each failed match makes that quadratic. Here
a trie of the vocabulary carries, for each node, the number of tokens that are final
once no longer match is possible there, and a failure link to the node for what remains.
One pass over the characters then gives the count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame

from mailsieve.llm.texts import map_batches, narrow

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"

#: Words remembered by a task before it starts afresh.
REMEMBERED = 500_000


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file (no control or byte pieces)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Counts the greedy longest-match pieces of a word in time linear in its length.

    A character without a piece of its own costs one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = set(pieces) - {""}
        cost = {c: len(c.encode("utf-8", "replace")) for p in pieces for c in p} | dict.fromkeys(pieces, 1)
        self.children: list[dict[str, int]] = [{}]
        final = [0]
        for piece in cost:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    final.append(0)
                node = self.children[node][c]
            final[node] = cost[piece]
        self.link = [0] * len(final)
        self.popped = [0] * len(final)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.children[parent].items():
                queue.append(node)
                if final[node]:
                    self.popped[node] = final[node]
                    continue
                tokens, rest = self.popped[parent], self.link[parent]
                while c not in self.children[rest]:
                    tokens, rest = tokens + self.popped[rest], self.link[rest]
                self.popped[node], self.link[node] = tokens, self.children[rest][c]

    def count(self, word: str) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = tokens = 0
        for c in word:
            while c not in children[node]:
                if not node:
                    tokens += len(c.encode("utf-8", "replace"))
                    break
                tokens += popped[node]
                node = link[node]
            else:
                node = children[node][c]
        while node:
            tokens += popped[node]
            node = link[node]
        return tokens


class _Counts(dict):
    """Piece counts of the words seen so far."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        self[word] = n = self.counter.count(WORD_START + word)
        return n


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Each row's ``doc_id``, ``n_words`` and ``n_tokens`` under the vocabulary ``pieces``.

    Words are separated by white space. A null or empty text has no words and no tokens;
    repeated rows give repeated results.
    """
    counter = PieceCounter(pieces)

    def start():
        known = _Counts(counter)

        def counts(ids, texts):
            words, tokens = [], []
            for text in texts:
                parts = text.split()
                words.append(len(parts))
                tokens.append(sum(map(known.__getitem__, parts)))
                if len(known) > REMEMBERED:
                    known.clear()
            return ids, words, tokens
        return counts

    return map_batches(narrow(docs), start, "doc_id long, n_words long, n_tokens long")
