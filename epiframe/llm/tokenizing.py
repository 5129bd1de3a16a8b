"""Fast encoding of many texts with one tokenizer file inside Spark tasks.

Texts repeat most of their words, so each worker process keeps the ids of
the words it has met and asks the tokenizers library only for new ones.
Splitting at ASCII white space is exact for tokenizers whose pre-tokenizer
never joins text across white space and drops the white space itself
(``word_bpe``-style vocabularies with word ends).  Texts that contain the
opening of a special token are encoded whole by the library.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

#: Words kept per worker process; the table starts anew when it is full.
MAX_CACHED_WORDS = 1_500_000
#: ASCII punctuation that may trail a word; it forms a token of its own.
_PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
#: Composed Latin letters: normalising leaves them as they are once lower-cased.
_LATIN = re.compile("[a-zß-öø-ÿÀ-ÖØ-Þ]+")
_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.specials = [token.content.encode() for token in
                         self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the model's vocabulary spells the bytes of each accented letter.
        self.spelling = {code: to_bytes.pre_tokenize_str(chr(code))[0][0]
                         for code in range(0xDF, 0x100)}

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype="<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Adds the ids of new words; a trailing run of ASCII punctuation
        after an ASCII letter or digit is looked up apart from its word."""
        known, parts, new = self.words, {}, set()
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            if stem and len(stem) < len(word) and stem[-1:].isalnum():
                tail = word[len(stem):]
                parts[word] = (stem, tail)
                new.update(part for part in (stem, tail) if part not in known)
            else:
                new.add(word)
        others, tokenize = [], self.tokenizer.model.tokenize
        for word in new:
            if not word.isalpha():              # not ASCII letters alone
                text = word.decode()
                if not _LATIN.fullmatch(text):
                    others.append(word)
                    continue
                text = text.lower().translate(self.spelling)
            else:
                text = word.decode()
            known[word] = array("I", [token.id for token in tokenize(text)]).tobytes()
        known.update(zip(others, self._encode_whole([word.decode() for word in others])))
        for word, (stem, tail) in parts.items():
            known[word] = known[stem] + known[tail]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ``<u4`` numbers."""
        if len(self.words) > MAX_CACHED_WORDS:
            self.words = {}
        out = []
        for text in texts:
            raw = text.encode()
            if any(token in raw for token in self.specials):
                out.append(self._encode_whole([text])[0])
                continue
            words = raw.lower().split()
            try:
                out.append(b"".join(map(self.words.__getitem__, words)))
            except KeyError:
                self._learn(set(words).difference(self.words))
                out.append(b"".join(map(self.words.__getitem__, words)))
        return out


def encoder(path: str) -> WordEncoder:
    """The worker process' encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
