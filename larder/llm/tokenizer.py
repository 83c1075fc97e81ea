"""Token ids of published tokenizer files, for use inside Spark tasks.

A tokenizer is read once by the session's driver process and sent to the
workers as bytes; its size is that of its vocabulary, never of the data.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from dataclasses import dataclass

# Split pattern of byte-level BPE vocabularies without a pattern of their own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Longer texts without a break go through the reference library, whose split has no backtracking limit.
LONGEST_RUN = 10_000


@dataclass(frozen=True)
class TokenizerFile:
    """Content and kind (``json`` or ``model``) of a tokenizer file."""

    kind: str
    content: bytes


def read_tokenizer(path: str | None = None) -> TokenizerFile:
    """Read a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return TokenizerFile(path.rpartition(".")[2], file.read())


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Token ids of texts exactly as the file's own library gives them, without added special tokens.

    Special strings inside a text become their special token, the library's
    default. Byte-level BPE files whose merges are in id order are encoded from
    their ranks, which gives the same ids several times faster.
    """

    def __init__(self, source: TokenizerFile):
        self.special: dict[str, int] = {}
        self.ranks = None
        if source.kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=source.content)
            self.plain = lambda text: model.encode(text, num_threads=1)
        else:
            from tokenizers import Tokenizer

            library = Tokenizer.from_buffer(source.content)
            library.no_truncation()
            library.no_padding()
            self.plain = lambda text: library.encode(text, add_special_tokens=False).ids
            self.ranks = self._ranks(json.loads(source.content))
        if self.special:
            self.special_strings = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def _ranks(self, spec: dict):
        model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
        byte_level = (
            model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not spec.get("normalizer")
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                               "byte_fallback", "ignore_merges"))
            and not any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added)
        )
        if not byte_level:
            return None
        vocab = model["vocab"]
        merges = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merges != sorted(merges):
            return None
        import tiktoken

        self.special = {a["content"]: a["id"] for a in added}
        as_byte = _byte_characters()
        ranks = {bytes(as_byte[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> array:
        if self.ranks is None or _long_run(text):
            return array("I", self.plain(text))
        if not self.special or not self.special_strings.search(text):
            return array("I", self.ranks.encode_ordinary(text))
        out = array("I")
        for part in self.special_strings.split(text):
            out.extend([self.special[part]] if part in self.special else self.ranks.encode_ordinary(part))
        return out


def _long_run(text: str) -> bool:
    """Whether the text may hold a single word or gap of over LONGEST_RUN characters."""
    return len(text) > LONGEST_RUN and max(map(len, text.split(" "))) > LONGEST_RUN or " " * LONGEST_RUN in text


@functools.lru_cache(maxsize=4)
def encoder(source: TokenizerFile) -> Encoder:
    """The encoder of this process for ``source``."""
    return Encoder(source)
