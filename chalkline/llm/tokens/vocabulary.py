"""Vocabulary, merges and pre-tokenization rules for a byte-level BPE tokenizer with an end-of-word suffix."""

from __future__ import annotations

import json
import re
import unicodedata
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from chalkline.llm.tables import tokenizer_path

# Pre-tokenization splits text into pieces: contractions, runs of letters, single digits and runs of symbols.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PIECE_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

LETTER = "letter"
DIGIT = "digit"
SYMBOL = "symbol"
SPACE = "space"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def read_tokenizer(path: str | None = None) -> str:
    """Validate a tokenizer file and return its JSON text. Only the driver reads it; tasks receive it by broadcast.

    Raises ``ValueError`` for unsupported tokenizers, for which these operators would produce incorrect ids.
    """
    path = tokenizer_path(path)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS,
        "pre_tokenizer": (spec["pre_tokenizer"] or {}).get("pretokenizers")
        == _PRE_TOKENIZERS,
        "added_tokens": not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        ),
        "decoder": spec["decoder"] is None,
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"{path} is not a lower-casing BPE with word ends; it differs in: {', '.join(unsupported)}."
        )
    return tokenizer_json


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its token character: itself if visible, otherwise a code point from U+0100 onward."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """Lookup tables parsed from a tokenizer file.

    Unicode properties are queried from the ``tokenizers`` library, one character at a time, because it
    uses a different Unicode version than Python.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        self.spellings = _bytes_to_unicode()
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(merge_pairs)
        }
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._composer = normalizers.NFC()
        self._normalizer = normalizers.Sequence(
            [self._composer, normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(PIECE_PATTERN), "removed", invert=True
        )
        latin = dict.fromkeys((LETTER, DIGIT, SYMBOL, SPACE), "")
        for code_point in range(256):
            latin[self.kind(chr(code_point))] += rf"\x{code_point:02x}"
        self._latin_non_letters = "|".join(
            [*CONTRACTIONS, f"[{latin[DIGIT]}]", f"[{latin[SYMBOL]}]+"]
        )
        self._unusual = "|".join(
            [
                f"[^{latin[LETTER]}{latin[DIGIT]}{latin[SYMBOL]}]",
                *map(re.escape, longest_first),
            ]
        )

    def strings(self) -> list[str | None]:
        """Return the token strings indexed by id, with ``None`` for unused ids."""
        id_to_token = {
            token_id: token for token, token_id in (self.ids | self.special_ids).items()
        }
        return [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]

    def spaced(self, words: pa.Array) -> pa.Array:
        """Return each word's ``pieces`` separated by spaces. Latin-1 is already NFC, so Arrow can split it."""
        latin_splits = pc.replace_substring_regex(
            pc.utf8_lower(words), self._latin_non_letters, r" \0 "
        )
        needs_fallback = pc.match_substring_regex(words, self._unusual)
        fallback_splits = [
            " ".join(self.pieces(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            latin_splits, needs_fallback, pa.array(fallback_splits, words.type)
        )

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into special tokens and normalized pieces."""
        pieces = []
        for segment in self._specials.split(text):
            if segment in self.special_ids:
                pieces.append(segment)
            else:
                pieces += [
                    piece
                    for piece, _ in self._splitter.pre_tokenize_str(
                        self.normalize(segment)
                    )
                ]
        return pieces

    def normalize(self, text: str) -> str:
        """Return ``text`` NFC-normalized and lowercased."""
        return self._normalizer.normalize_str(text)

    def compose_around_specials(self, text: str, placeholder: str) -> str:
        """Replace each special token in ``text`` with ``placeholder`` and NFC-normalize the rest.

        After this, each character can be normalized independently.
        """
        parts = self._specials.split(text)[::2]
        to_nfc = self._composer.normalize_str
        return placeholder.join(
            [
                part if unicodedata.is_normalized("NFC", part) else to_nfc(part)
                for part in parts
            ]
        )

    def kind(self, character: str) -> str:
        """Classify a normalized character as a letter, digit, symbol or space."""
        n_pieces = len(self._splitter.pre_tokenize_str(character * 2))
        if n_pieces != 1:
            return DIGIT if n_pieces else SPACE
        return (
            LETTER
            if len(self._splitter.pre_tokenize_str(f"a{character}")) == 1
            else SYMBOL
        )
