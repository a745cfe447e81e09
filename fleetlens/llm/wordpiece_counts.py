"""Counting greedy word pieces without building them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from fleetlens.llm.batches import with_computed

WORD_START = "▁"
# Counts of words that a task remembers; it starts anew when they are more.
REMEMBERED_WORDS = 1_000_000


def piece_counter(pieces: Iterable[str]) -> Callable[[str], int]:
    """A function from a string to the number of pieces that greedy longest-first
    matching cuts it into, in time linear in the string.

    The pieces form a trie.  Where the next character leads out of it, a node's
    failure link leads on to where matching would stand after the longest pieces
    of what was read are taken off, and ``popped`` has their count in advance.  A
    character that is no piece counts as its UTF-8 bytes.
    """
    pieces = set(pieces) - {""}
    goto: list[dict[str, int]] = [{}]
    cost = [0]  # of the piece that ends at the node; 0: none
    for piece in sorted(pieces):
        node = 0
        for depth, c in enumerate(piece):
            if c not in goto[node]:
                goto[node][c] = len(goto)
                goto.append({})
                cost.append(len(c.encode("utf-8", "surrogatepass")) if depth == 0 else 0)
            node = goto[node][c]
        cost[node] = 1
    fail, popped = [0] * len(goto), cost[:]
    level = [(0, c, child) for c, child in goto[0].items()]
    while level:
        for parent, c, node in level:
            if cost[node]:
                continue  # a piece ends here: take it off and go on from the root
            at, count = fail[parent], popped[parent]
            while at and c not in goto[at]:
                count += popped[at]
                at = fail[at]
            if c in goto[at]:
                fail[node], popped[node] = goto[at][c], count
            else:
                fail[node], popped[node] = 0, count + len(c.encode("utf-8", "surrogatepass"))
        level = [(node, c, child) for _, _, node in level for c, child in goto[node].items()]

    def count(text: str) -> int:
        node = total = 0
        for c in text:
            after = goto[node].get(c)
            while after is None and node:
                total += popped[node]
                node = fail[node]
                after = goto[node].get(c)
            if after is None:
                total += len(c.encode("utf-8", "surrogatepass"))
            else:
                node = after
        while node:
            total += popped[node]
            node = fail[node]
        return total

    return count


def count_word_pieces(docs: DataFrame, pieces: Iterable[str], text: str = "text") -> DataFrame:
    """Adds ``n_words`` and ``n_pieces``: words between white space, and the pieces of
    all of them, each word led by the word-start mark.  Null and empty texts have 0."""
    pieces = sorted(set(pieces))

    def start() -> Callable[[list[str]], list[list]]:
        count = piece_counter(pieces)
        known: dict[str, int] = {}

        def of(word: str) -> int:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            known[word] = n = count(WORD_START + word)
            return n

        def compute(texts: list[str]) -> list[list]:
            words = [t.split() for t in texts]
            return [[len(w) for w in words], [sum(known.get(x) or of(x) for x in w) for w in words]]

        return compute

    return with_computed(docs, text, {"n_words": LongType(), "n_pieces": LongType()}, start)


def sentencepiece_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with their scores, control, unknown and
    byte pieces left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}
