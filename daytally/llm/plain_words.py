"""Fast path that passes words made only of Latin letters directly to a tokenizer's model.

Normalisation and pre-tokenization dominate the ``tokenizers`` runtime. The supported steps never
split a run of letters and map each letter independently, so they only need to run once per letter.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass

import tokenizers

_LATIN_CODE_POINT_END = 0x180
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_SUPPORTED_LAST_STEP = {"type": "ByteLevel", "add_prefix_space": False}


@dataclass(frozen=True)
class PlainWordSpec:
    """A regex matching plain words, and a translation table to the tokenizer model's alphabet."""

    pattern: re.Pattern[str]
    spelling: dict[int, str]

    @classmethod
    def of(cls, tokenizer: tokenizers.Tokenizer) -> PlainWordSpec | None:
        """Build the spec; return None for unsupported steps or added tokens a word may contain."""
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content).isdisjoint(string.punctuation) for token in added_tokens
        ):
            return None
        config = json.loads(tokenizer.to_str())
        *steps, last_step = _get_steps(config["normalizer"]) + _get_steps(
            config["pre_tokenizer"]
        ) or [{}]
        all_supported = all(
            any(_step_matches(step, expected) for expected in _SUPPORTED_STEPS)
            for step in steps
        )
        if not (all_supported and _step_matches(last_step, _SUPPORTED_LAST_STEP)):
            return None

        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if config["normalizer"]
                else text
            )
            return [
                pre_token
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        latin_letters = filter(str.isalpha, map(chr, range(_LATIN_CODE_POINT_END)))
        letter_map = {
            letter: pre_tokenize(letter)[0]
            for letter in latin_letters
            if len(pre_tokenize(f"a{letter}a")) == 1
        }
        space_prefix = pre_tokenize(" a")[0].removesuffix(letter_map["a"])
        return cls(
            re.compile(f" ?[{''.join(letter_map)}]+"),
            str.maketrans(letter_map | {" ": space_prefix}),
        )


def _get_steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers", stage.get("pretokenizers", [stage])) if stage else []
    )


def _step_matches(step: dict, expected: dict) -> bool:
    return all(step.get(name) == value for name, value in expected.items())
