"""Synthetic training examples for the secret tagger.

Real secrets must not be collected for training. Instead, corpus passages are injected with random
fake credentials in well-known formats, and with similar-looking non-secrets as hard negatives.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

# In the templates, <x:n-m> expands to between n and m random characters from alphabet x.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": string.digits + "abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + "234567",
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w):(\d+)(?:-(\d+))?>")

# Formats that are recognisable as secrets without any context.
_KEY_TEMPLATES = (
    "AKIA<k:16>",
    "ASIA<k:16>",
    "AIza<a:35>",
    "ghp_<a:36>",
    "glpat-<a:20>",
    "sk-<a:32-48>",
    "sk_live_<a:24>",
    "xoxb-<d:11>-<d:12>-<a:24>",
    "eyJ<a:17-33>.eyJ<a:30-60>.<a:43>",
    "<b:40>",
    "<h:32-64>",
)
# Values that are identified as secrets by their context, followed by those contexts.
_VALUE_TEMPLATES = (
    *_KEY_TEMPLATES,
    "<a:8-24>",
    "<a:8-24>",
    "<h:12-24>",
    "<u:1><l:5-8><d:2-4>",
    "<l:6-9><d:1-3>",
)
_CONTEXT_TEMPLATES = (
    "{name}={}",
    "{name}: {}",
    '{name} = "{}"',
    "{name}='{}'",
    '"{name}": "{}",',
    "--{name} {}",
    "my {name} is {}",
    "Authorization: Bearer {}",
    "postgres://<l:4-8>:{}@<l:4-8>.example.com/<l:4>",
)
_SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "secret",
        "token",
        "api_key",
        "apikey",
    ),
    *(
        "access_key",
        "private_key",
        "client_secret",
        "auth_token",
        "credentials",
        "DB_PASSWORD",
    ),
)
_NON_SECRET_NAMES = (
    "host",
    "user",
    "name",
    "port",
    "version",
    "path",
    "mode",
    "LOG_LEVEL",
    "timeout",
)
_NON_SECRET_TEMPLATES = (
    "<l:3-9>.<d:2>@<l:4><d:1>.example.com",
    "<l:3-9>@example.org",
    "<d:1-3>.<d:1-3>.<d:1-3>.<d:1-3>",
    "+1 (<d:3>) 555-<d:4>",
    "<d:4>-<d:2>-<d:2>T<d:2>:<d:2>:<d:2>Z",
    "<h:8>-<h:4>-<h:4>-<h:4>-<h:12>",
    "https://www.example.com/<l:3-9>/<l:3-9>-<l:3-9>?page=<d:1-3>",
    "/usr/<l:3-6>/<l:3-9>_<l:3-9>.<l:2-3>",
    "<l:3-6><u:1><l:3-8><u:1><l:3-8>(<l:1-5>)",
    "<u:3-9>_<u:3-9>",
    "<u:4-24>!! <u:2-9>, <u:2-14>",
    "<u:1><l:14-30>",
    "v<d:1>.<d:1-2>.<d:1-2>",
    "$<d:1-4>.<d:2>",
    "<d:1-12>",
    "<l:2-5><d:1-3>",
    "### ... --- *** ===",
    "the password must be changed",
    "a secret that nobody keeps",
    "token: null",
    "password = os.environ[<l:4>]",
)


class LabelledExample(NamedTuple):
    """A text with the start and end offsets, in code points, of each secret in it."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], files: int, seed: int
) -> Iterator[LabelledExample]:
    """Yield each passage with random insertions, then ``files`` small config and key files."""
    rng = Random(seed)
    for passage in passages:
        fragments = [LabelledExample(word, ()) for word in passage.split(" ")]
        for _ in range(rng.randrange(6)):
            fragments.insert(rng.randint(0, len(fragments)), _random_insertion(rng))
        yield _join_examples(fragments, " ")
    for file_index in range(files):
        if file_index % 20:
            yield _join_examples(
                [_random_insertion(rng) for _ in range(rng.randint(1, 12))], "\n"
            )
        else:
            key_lines = [
                _label_as_secret(_fill_template("<b:64>", rng)) for _ in range(3)
            ]
            header, footer = (
                LabelledExample(f"-----{marker} PRIVATE KEY-----", ())
                for marker in ("BEGIN", "END")
            )
            yield _join_examples([header, *key_lines, footer], "\n")


def _random_insertion(rng: Random) -> LabelledExample:
    draw = rng.random()
    if draw < 0.2:
        return _label_as_secret(_fill_template(rng.choice(_KEY_TEMPLATES), rng))
    if draw < 0.5:
        context = rng.choice(_CONTEXT_TEMPLATES).replace(
            "{name}", rng.choice(_SECRET_NAMES)
        )
        prefix, suffix = (
            LabelledExample(part, ())
            for part in _fill_template(context, rng).split("{}")
        )
        return _join_examples(
            [
                prefix,
                _label_as_secret(_fill_template(rng.choice(_VALUE_TEMPLATES), rng)),
                suffix,
            ],
            "",
        )
    non_secret = _fill_template(rng.choice(_NON_SECRET_TEMPLATES), rng)
    if draw < 0.65:
        non_secret = rng.choice(_CONTEXT_TEMPLATES[:7]).format(
            non_secret, name=rng.choice(_NON_SECRET_NAMES)
        )
    return LabelledExample(non_secret, ())


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def _label_as_secret(text: str) -> LabelledExample:
    return LabelledExample(text, [(0, len(text))])


def _join_examples(
    examples: Sequence[LabelledExample], separator: str
) -> LabelledExample:
    spans, offset = [], 0
    for example in examples:
        spans += [(offset + start, offset + end) for start, end in example.spans]
        offset += len(example.text) + len(separator)
    return LabelledExample(separator.join(example.text for example in examples), spans)
