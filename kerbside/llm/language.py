"""Language identification by cross-parsing.

For each language, a suffix automaton over labelled text knows every string that occurs
in it. A text is cut greedily into the longest phrases that the automaton knows. Text of
the same language has long phrases, so few are needed; the language with the lowest
entropy estimate, phrases x log2(labelled length) / text length, wins.

The automata are the only thing learned from a sample: up to ``PIECES`` pieces of
``PIECE_CHARS`` characters per language. Every text is parsed in full, in blocks of
``BLOCK`` characters that are stepped through side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import held_out, map_texts

PIECES = 64
PIECE_CHARS = 600
BLOCK = 256
UNDETERMINED = "und"
_PAD, _GAP = 0, 1


def suffix_automaton(text: Iterable[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = moves[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                twin = len(moves)
                moves.append(dict(moves[old]))
                link.append(link[old])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(symbol) == old:
                    moves[at][symbol] = twin
                    at = link[at]
                link[old] = link[new] = twin
        last = new
    return moves


class CrossParser:
    """Phrase counts of texts against the labelled text of each language."""

    def __init__(self, samples: dict[str, list[str]]):
        joined = {lang: "\n".join(pieces) for lang, pieces in sorted(samples.items())}
        letters = sorted({c for text in joined.values() for c in text.lower() if c.isalpha()})
        self.codes = np.zeros(0x110000, dtype=np.uint16)
        self.letter = np.zeros(0x110000, dtype=bool)
        known = {c: i + 3 for i, c in enumerate(letters)}
        for point in range(0x110000):
            c = chr(point)
            self.letter[point] = c.isalpha()
            self.codes[point] = known.get(c.lower(), 2) if self.letter[point] else _GAP
        self.width = len(letters) + 3
        self.langs, self.bits, self.tables = [], [], []
        for lang, text in joined.items():
            symbols = self.normalise(text)
            self.langs.append(lang)
            self.bits.append(np.log2(len(symbols) + 1))
            self.tables.append(self._table(suffix_automaton(symbols.tolist())))

    def _table(self, moves: list[dict[int, int]]) -> np.ndarray:
        """Flat table of (next state x width) * 2, plus 1 where a new phrase begins."""
        fresh = np.ones(self.width, dtype=np.int64)  # a symbol that the language lacks is a phrase of its own
        for symbol, to in moves[0].items():
            fresh[symbol] = 2 * to * self.width + 1
        fresh[_PAD] = 0
        table = np.tile(fresh, (len(moves), 1))
        for state, out in enumerate(moves):
            for symbol, to in out.items():
                if state:
                    table[state, symbol] = 2 * to * self.width
        return table.ravel().astype(np.int32 if table.max() < 2**31 else np.int64)

    def normalise(self, text: str) -> np.ndarray:
        """Letter codes, case folded; anything between letters is one gap."""
        return self._squeeze(self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")])

    @staticmethod
    def _squeeze(codes: np.ndarray) -> np.ndarray:
        gap = codes == _GAP
        return codes[~(gap & np.concatenate([[True], gap[:-1]]))] if len(codes) else codes

    def has_letter(self, text: str) -> bool:
        return bool(self.letter[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")].any())

    def phrases(self, symbols: list[np.ndarray]) -> np.ndarray:
        """Phrase counts, a row for each text and a column for each language."""
        blocks = [max(1, -(-len(s) // BLOCK)) for s in symbols]
        grid = np.full((sum(blocks), BLOCK), _PAD, dtype=np.uint16)
        first = np.cumsum([0, *blocks[:-1]])
        flat = grid.ravel()
        for at, s in zip(first, symbols):
            flat[at * BLOCK : at * BLOCK + len(s)] = s
        steps = np.ascontiguousarray(grid.T).astype(np.int32)
        counts = np.empty((len(symbols), len(self.langs)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(grid), dtype=table.dtype)
            begun = np.zeros(len(grid), dtype=np.int64)
            for step in steps:
                move = table[state + step]
                begun += move & 1
                state = move >> 1
            counts[:, k] = np.add.reduceat(begun, first)
        return counts

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text; see ``identify_languages``."""
        out: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and self.langs and self.has_letter(t)]
        if rows:
            symbols = [self.normalise(texts[i]) for i in rows]
            entropy = self.phrases(symbols) * self.bits / np.array([[len(s)] for s in symbols])
            best = entropy.argmin(axis=1)
            inverse = 1 / entropy
            score = inverse.max(axis=1) / inverse.sum(axis=1)
            for i, b, s in zip(rows, best, score):
                out[i] = (self.langs[b], float(s))
        return out


def labelled_pieces(docs: DataFrame, pieces: int = PIECES, chars: int = PIECE_CHARS) -> dict[str, list[str]]:
    """Per language, the start of up to ``pieces`` labelled texts, spread by a hash of
    doc_id. Only rows outside the held-out third are used."""
    usable = docs.where(~held_out("doc_id") & F.col("lang").isNotNull() & (F.length("text") > 0))
    ticket = F.xxhash64("doc_id")
    picked = usable.groupBy("lang", F.pmod(ticket, F.lit(pieces)).alias("slot")).agg(F.min(ticket).alias("ticket"))
    tickets = [r.ticket for r in picked.select("ticket").collect()]
    if not tickets:
        return {}
    rows = usable.where(ticket.isin(tickets)).select("lang", F.substring("text", 1, chars).alias("text")).distinct()
    found: dict[str, list[str]] = {}
    for r in sorted(rows.collect()):
        found.setdefault(r.lang, []).append(r.text)
    return found


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, lang_pred and score of every document.

    ``labelled`` (doc_id, text, lang) teaches the languages, ``docs`` itself by default.
    NULL texts, texts without a letter, and all texts when no language could be learned,
    are ``und`` with score 0. The score is the winner's share of the inverse entropies,
    1 when only one language is known. Ties go to the first language by name.
    """
    parser = CrossParser(labelled_pieces(docs if labelled is None else labelled))
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def find(texts):
        langs, scores = zip(*shared.value.predict([t.decode("utf-8", "replace") if t else None for t in texts]))
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(docs, find, "lang_pred string, score double", carry, 4_000_000)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out mark."""
    found = identify_languages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
