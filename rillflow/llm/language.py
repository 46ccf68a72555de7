"""Language of each word by a linear-chain conditional random field, summed up per text."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.common import text_or_empty

GRAM_BITS = 18
GRAMS = (2, 3, 4, 5)
HASH_FACTOR = 0x9E3779B1  # the golden ratio in 32 bits
EDGE = b"\x01"  # stands before and after a word, so that its n-grams include its affixes
SPAN_WORDS = 16
WORDS_AT_ONCE = 2_000_000


def gram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed affixes and n-grams of the words: feature rows per size, validity, first places."""
    raw = np.frombuffer(EDGE + EDGE.join(w.replace("\x01", "").encode() for w in words) + EDGE, "u1")
    edge = raw == EDGE[0]
    word_of = np.cumsum(edge) - 1
    raw = np.concatenate([raw, np.zeros(max(GRAMS), "u1")]).astype("uint32")
    word_at = np.concatenate([word_of, np.full(max(GRAMS), len(words))])
    n = len(word_of) - 1
    features, valid = np.zeros((len(GRAMS), n), "int32"), np.zeros((len(GRAMS), n), bool)
    for k, size in enumerate(GRAMS):
        code = np.full(n, size, "uint32")
        for i in range(size):
            code = code * np.uint32(0x01000193) ^ raw[i:i + n]
        features[k] = code * np.uint32(HASH_FACTOR) >> np.uint32(32 - GRAM_BITS)
        # the last byte may be the edge after the word, but nothing before it may
        valid[k] = word_at[size - 2:size - 2 + n] == word_of[:n]
    return features, valid, np.flatnonzero(edge[:-1])


@dataclass
class LanguageModel:
    """Weights of hashed n-grams, of known words, and of moves between languages."""

    languages: list[str]
    grams: np.ndarray
    lexicon: dict[str, int]
    words: np.ndarray
    moves: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word, the likelihood of each language up to a factor."""
        features, valid, firsts = gram_features(words)
        total = np.zeros((features.shape[1], len(self.languages)), "float32")
        for f, v in zip(features, valid, strict=True):
            total += self.grams.take(f, axis=0) * v[:, None]
        scores = np.add.reduceat(total, firsts, axis=0)
        known = np.array([self.lexicon.get(w, -1) for w in words])
        scores[known >= 0] += self.words[known[known >= 0]]
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """For each text's words, the expected share of each language, by forward-backward.

        Texts advance together, one word at a time, the longest first; a text
        leaves when its words end.
        """
        lengths = np.array([len(t) for t in texts], "int64")
        k = len(self.languages)
        shares = np.zeros((len(texts), k))
        if not lengths.sum() or not k:
            return shares
        order = np.argsort(-lengths, kind="stable")
        ordered = lengths[order]
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts[i] for i in order)), "int32")
        # the first words of all texts, then the second ones, and so on: a step works on neighbours in memory
        running = np.searchsorted(-ordered, -np.arange(ordered[0]), side="left")  # texts longer than t
        ends = np.cumsum(running)
        nth = np.arange(len(ids)) - np.repeat(np.cumsum(ordered) - ordered, ordered)
        by_step = np.empty_like(ids)
        by_step[(ends - running)[nth] + np.repeat(np.arange(len(texts)), ordered)] = ids
        scores = np.ascontiguousarray(self.word_scores(list(numbers)).T).take(by_step, axis=1)

        moves = np.exp(self.moves).astype("float32")
        into = np.ascontiguousarray(moves.T)
        forward = np.empty_like(scores)
        state = np.full((k, len(texts)), 1 / k, "float32")
        for t, (n, end) in enumerate(zip(running, ends, strict=True)):
            state = (into @ state[:, :n] if t else state[:, :n]) * scores[:, end - n:end]
            state /= state.sum(axis=0)
            forward[:, end - n:end] = state
        back = np.ones((k, len(texts)), "float32")
        sums = np.zeros((k, len(texts)))
        for n, end in zip(running[::-1], ends[::-1], strict=True):
            joint = forward[:, end - n:end] * back[:, :n]
            sums[:, :n] += joint / joint.sum(axis=0)
            new = moves @ (back[:, :n] * scores[:, end - n:end])
            back[:, :n] = new / new.sum(axis=0)
        shares[order] = (sums / np.maximum(ordered, 1)).T
        return shares


def fit_languages(spans: list[list[str]], labels: list[str], steps: int = 40, rate: float = 0.3,
                  penalty: float = 1e-4, length: int = 128, seed: int = 7) -> LanguageModel:
    """Fit the field to word spans of known language.

    Spans of all languages are shuffled into code-switched sequences, so the
    moves between languages are learned too. Full-batch ascent with step sizes
    by past gradients.
    """
    languages = sorted(set(labels))
    k = len(languages)
    order = np.random.default_rng(seed).permutation(len(spans))
    words = [w for i in order for w in spans[i]]
    truth = np.array([languages.index(labels[i]) for i in order for _ in spans[i]], "int64")
    length = max(1, min(length, len(words)))
    sequences = len(words) // length
    words, truth = words[:sequences * length], truth[:sequences * length].reshape(sequences, length)
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], "int64").reshape(sequences, length)
    often = np.bincount(ids.ravel())
    lexicon = {w: n for n, w in enumerate(w for w, i in numbers.items() if often[i] > 2)}
    model = LanguageModel(languages, np.zeros((1 << GRAM_BITS, k), "float32"), lexicon,
                          np.zeros((len(lexicon), k), "float32"), np.zeros((k, k), "float32"))
    if k < 2:
        return model

    # the n-grams of all words, word by word, and their order by n-gram: found once for all steps
    features, valid, firsts = gram_features(list(numbers))
    owner = np.repeat(np.arange(len(firsts)), np.diff([*firsts, features.shape[1]]))
    gram_words = np.repeat(owner, valid.sum(axis=0))
    used, gram_rows = np.unique(features.T[valid.T], return_inverse=True)
    word_starts = np.searchsorted(gram_words, np.arange(len(numbers)))
    by_gram = np.argsort(gram_rows, kind="stable")
    gram_starts = np.searchsorted(gram_rows[by_gram], np.arange(len(used)))
    words_by_gram = gram_words[by_gram]
    grams = np.zeros((len(used), k), "float32")
    in_lexicon = np.array([i for w, i in numbers.items() if w in lexicon], "int64")
    seen_moves = np.zeros((k, k))
    np.add.at(seen_moves, (truth[:, :-1], truth[:, 1:]), 1)
    past = [np.full_like(w, 1e-6) for w in (grams, model.words, model.moves)]
    for _ in range(steps):
        by_word = np.add.reduceat(grams.take(gram_rows, axis=0), word_starts, axis=0)
        by_word[in_lexicon] += model.words
        scores = np.exp(by_word - by_word.max(axis=1, keepdims=True)).take(ids, axis=0)
        moves = np.exp(model.moves)
        forward, back = np.empty_like(scores), np.ones_like(scores)
        forward[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            state = forward[:, t - 1] @ moves * scores[:, t]
            forward[:, t] = state / state.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            state = (back[:, t + 1] * scores[:, t + 1]) @ moves.T
            back[:, t] = state / state.sum(axis=1, keepdims=True)
        joint = forward * back
        missed = -joint / joint.sum(axis=2, keepdims=True)
        missed[np.arange(sequences)[:, None], np.arange(length), truth] += 1
        left, right = forward[:, :-1].reshape(-1, k), (scores * back)[:, 1:].reshape(-1, k)
        expected = moves * ((left / ((left @ moves) * right).sum(axis=1, keepdims=True)).T @ right)
        by_word = np.stack([np.bincount(ids.ravel(), missed[:, :, j].ravel(), len(numbers)) for j in range(k)], 1)
        slopes = [np.add.reduceat(by_word.take(words_by_gram, axis=0), gram_starts, axis=0),
                  by_word[in_lexicon], seen_moves - expected]
        for weights, slope, squares in zip((grams, model.words, model.moves), slopes, past, strict=True):
            slope = slope / len(words) - penalty * weights / 100
            squares += slope ** 2
            weights += rate * slope / np.sqrt(squares)
    model.grams[used] = grams
    return model


def words_of(text: str) -> list[str]:
    return text.lower().split()


def train_languages(docs: DataFrame, per_language: int = 300, spans_per_text: int = 30,
                    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on spans of at most ``per_language`` labelled documents of each language.

    Documents are drawn by a hash of their id. Each gives up to ``spans_per_text``
    spans of ``SPAN_WORDS`` words, spread evenly over the whole text.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    drawn = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("id", "lang")

    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = words_of(text)
            starts = range(0, len(words), SPAN_WORDS)
            chosen = starts[::-(-len(starts) // spans_per_text) or 1]
            out.append([" ".join(words[s:s + SPAN_WORDS]) for s in chosen])
        return pd.Series(out, dtype="object")

    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    sample = (texts.join(F.broadcast(drawn), "id")  # at most per_language ids of each language
              .select("id", "lang", F.explode(F.pandas_udf(cut, "array<string>")("text")).alias("span"))
              .toPandas().sort_values(["id", "lang", "span"]))
    return fit_languages([s.split() for s in sample["span"]], sample["lang"].tolist())


def detect_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The main language of every whole text and its expected share of the words.

    Returns ``doc_id, lang_pred, score, shares``; ``shares`` maps each language to its share,
    which shows code-switched texts. A text that is null or has no letters is
    ``und`` with score 0. Repeated rows are judged alike; other columns are ignored.
    """
    def judge(batches):
        for rows in batches:
            texts = rows["text"].tolist()
            found = np.zeros((len(texts), len(model.languages)))
            start = words = 0
            for i, text in enumerate(texts):
                words += len(text) // 6
                if words > WORDS_AT_ONCE or i == len(texts) - 1:
                    found[start:i + 1] = model.shares([words_of(t) for t in texts[start:i + 1]])
                    start, words = i + 1, 0
            best = found.argmax(axis=1) if model.languages else [0] * len(texts)
            known = [bool(model.languages and any(map(str.isalpha, t))) for t in texts]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "lang_pred": [model.languages[b] if k else "und" for b, k in zip(best, known, strict=True)],
                "score": [min(1.0, float(found[i, b])) if k else 0.0
                          for i, (b, k) in enumerate(zip(best, known, strict=True))],
                "shares": [dict(zip(model.languages, map(float, s), strict=True)) if k else {}
                           for s, k in zip(found, known, strict=True)]})

    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(judge, f"doc_id {kind}, lang_pred string, score double, shares map<string,double>")
