"""Generate training examples for the secret tagger by embedding synthetic credentials and hard negatives in text.

Real secrets are too rare and too sensitive to label, so all values here are randomly generated.
"""

import random
import string
import uuid
from typing import NamedTuple

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
# Publicly documented access token prefixes.
_TOKEN_PREFIXES = ["AIza", "ghp_", "glpat-", "hf_", "npm_", "sk-", "sk_live_", "xoxb-"]
# Config keys for secret and non-secret values.
_SECRET_NAMES = """access_key access_token api_key apikey auth_token client_secret credential db_password
    passphrase passwd password private_key pwd secret secret_key token""".split()
_NON_SECRET_NAMES = (
    """build checksum color commit email etag host id name order path phone port region
    request_id revision timeout url user version""".split()
)
# Templates for config settings and for inline mentions of secret and non-secret values.
_SETTING_TEMPLATES = [
    '{name} = "{}"',
    "{name} = '{}'",
    "{name}={}",
    "{name}: {}",
    '"{name}": "{}",',
    "export {name}={}",
    "--{name} {}",
]
_SECRET_TEMPLATES = [
    "Authorization: Bearer {}",
    "the {name} is {}",
    "postgres://admin:{}@db.example.com/app",
]
_NEUTRAL_TEMPLATES = ["{}", "({})", '"{}"', "see {}."]
_PLACEHOLDERS = [
    "",
    "none",
    "null",
    "true",
    "required",
    "********",
    "${SECRET}",
    "<your key>",
    "os.environ",
    "ask()",
]


class Example(NamedTuple):
    """A text and the spans of its secrets, as code point offsets."""

    text: str
    spans: list[tuple[int, int]]

    def __add__(self, other: "Example") -> "Example":
        offset = len(self.text)
        shifted_spans = [(start + offset, end + offset) for start, end in other.spans]
        return Example(self.text + other.text, self.spans + shifted_spans)


def generate_training_examples(
    passages: list[Example], n_generated: int, seed: int = 0
) -> list[Example]:
    """Return ``passages`` plus ``n_generated`` synthetic sentences and config files built with their words."""
    draw = random.Random(seed)
    word_lists = [
        passage.text.split()
        for passage in passages
        if passage.text.strip() and not passage.spans
    ]
    word_lists = word_lists or [_NON_SECRET_NAMES]

    def sample_phrase() -> str:
        words = draw.choice(word_lists)
        start = draw.randrange(len(words))
        return " ".join(words[start : start + draw.randrange(7)])

    generated = []
    for _ in range(n_generated):
        if draw.random() < 0.15:
            lines = (
                _generate_statement(draw, sample_phrase()) + Example("\n", [])
                for _ in range(draw.randint(2, 4))
            )
            generated.append(sum(lines, Example("", [])))
        else:
            prefix = sample_phrase() + draw.choice([" ", " ", " ", "\n"])
            suffix = draw.choice([" ", " ", ". ", ", ", "\n"]) + sample_phrase()
            generated.append(
                Example(prefix, [])
                + _generate_statement(draw, sample_phrase())
                + Example(suffix, [])
            )
    return passages + generated


def _generate_statement(draw: random.Random, phrase: str) -> Example:
    kind = draw.choices(
        ["named", "bare", "plain", "placeholder", "mention"], [8, 3, 7, 1, 1]
    )[0]
    names, templates, value = {
        "named": (
            _SECRET_NAMES,
            _SETTING_TEMPLATES + _SECRET_TEMPLATES,
            draw.choice(
                [
                    _generate_recognisable_secret,
                    _generate_opaque_value,
                    _generate_opaque_value,
                ]
            )(draw),
        ),
        "bare": (
            _NON_SECRET_NAMES,
            _NEUTRAL_TEMPLATES + ["{}", "{}", "{name}={}"],
            _generate_recognisable_secret(draw),
        ),
        "plain": (
            _NON_SECRET_NAMES,
            _SETTING_TEMPLATES + 2 * _NEUTRAL_TEMPLATES,
            _generate_non_secret_value(draw),
        ),
        "placeholder": (_SECRET_NAMES, _SETTING_TEMPLATES, draw.choice(_PLACEHOLDERS)),
        "mention": (_SECRET_NAMES, ["the {name} is {}", "{name} {}"], phrase),
    }[kind]
    name = draw.choice([str.lower, str.lower, str.upper, str.title])(draw.choice(names))
    prefix, suffix = draw.choice(templates).replace("{name}", name).split("{}")
    return Example(
        prefix + value + suffix,
        [(len(prefix), len(prefix + value))] if kind in ("named", "bare") else [],
    )


def _random_string(
    draw: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))


def _generate_recognisable_secret(draw: random.Random) -> str:
    """Generate a credential that is identifiable by its format alone, without a config key."""
    return draw.choice(
        [
            draw.choice(["AKIA", "ASIA"])
            + _random_string(draw, string.ascii_uppercase + string.digits, 16, 16),
            draw.choice(_TOKEN_PREFIXES) + _random_string(draw, _ALPHANUMERIC, 20, 48),
            draw.choice(_TOKEN_PREFIXES)
            + _random_string(draw, _ALPHANUMERIC + "-_", 20, 48),
            ".".join(
                prefix + _random_string(draw, _ALPHANUMERIC + "-_", 16, 60)
                for prefix in ("eyJ", "eyJ", "")
            ),
        ]
    )


def _generate_opaque_value(draw: random.Random) -> str:
    return draw.choice(
        [
            _random_string(draw, draw.choice([_HEX, _HEX.upper()]), 16, 64),
            _random_string(draw, _ALPHANUMERIC, 8, 40),
            _random_string(draw, _ALPHANUMERIC + "+/", 22, 64)
            + draw.choice(["", "=", "=="]),
            _random_string(draw, _ALPHANUMERIC, 4, 9)
            + draw.choice("!#$%&*")
            + _random_string(draw, _ALPHANUMERIC, 3, 8),
            _random_string(draw, string.ascii_lowercase, 5, 10).title()
            + _random_string(draw, string.digits, 2, 4),
            str(uuid.UUID(int=draw.getrandbits(128))),
        ]
    )


def _generate_non_secret_value(draw: random.Random) -> str:
    names = draw.choices(_NON_SECRET_NAMES, k=draw.randint(1, 5))
    return draw.choice(
        [
            _random_string(draw, string.digits, 1, 20),
            _random_string(draw, _HEX, 6, 12),
            ".".join(
                _random_string(draw, string.digits, 1, 3)
                for _ in range(draw.randint(2, 4))
            ),
            str(uuid.UUID(int=draw.getrandbits(128))),
            draw.choice("/_-").join(names),
            "".join(names).title() + _random_string(draw, string.digits, 0, 2),
            "".join(map(str.title, names)) + _random_string(draw, string.digits, 0, 2),
            f"{names[0]}.{draw.randrange(100)}@example.com",
            "https://example.com/" + "/".join(names),
        ]
    )
