"""Training for the secret tagger on annotated or synthetic files."""

from collections.abc import Iterable, Iterator
from itertools import islice
from random import Random

import numpy as np
import pyarrow as pa

from paceline.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from paceline.llm.invention import fill_template, random_prose
from paceline.llm.secret_features import N_FEATURES, tokenize, token_features

MAX_FILES = 2_000

# A text and the (start, end) code point offsets of its secrets.
AnnotatedText = tuple[str, list[tuple[int, int]]]

# Synthetic tokens in the published formats of common providers. These are secrets in any context.
_PROVIDER_TOKEN_TEMPLATES = (
    "<AKIA|ASIA><code:16>",
    "AIza<urlsafe:35>",
    "<ghp_|gho_|npm_|hf_><alnum:34-36>",
    "glpat-<urlsafe:20>",
    "xox<b|p>-<digit:11>-<digit:12>-<alnum:24>",
    "<sk-|sk_live_|rk_live_><alnum:24-48>",
    "eyJ<urlsafe:17-33>.eyJ<urlsafe:30-60>.<urlsafe:43>",
)
# Values that are secrets only in some contexts.
_RANDOM_SECRET_TEMPLATES = (
    "<hex:16-64>",
    "<alnum:10-40>",
    "<base64:22-43><|=|==>",
    "<code:16-24>",
)
_PASSWORD_TEMPLATES = (
    "<Word><digit:2-4><|!>",
    "<word><digit:1-4>",
    "<alnum:4-8><symbol><alnum:4-8>",
)
# Values that are not secrets, even when assigned to a secret-like name.
_PLACEHOLDER_TEMPLATES = (
    "<None|null|true|changeme|required|string|REDACTED|your_token_here|xxxxxxxxxxxx|********>",
    "${<upper:2-6>_<TOKEN|PASSWORD>}",
    'os.environ["<upper:2-6>_KEY"]',
    "<word>.<word>()",
)
_NON_SECRET_TEMPLATES = (
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
    "<hex:7-12>",
    "<digit:1-18>",
    "<byte>.<byte>.<byte>.<byte>",
    "+<digit> (<digit:3>) <digit:3>-<digit:4>",
    "<word><|.><digit:0-2>@<word><digit:0-1>.<word>.com",
    "https://<word>.org/<word>/<word>-<digit:2-6>",
    "/<word>/<word><digit>/<word>_<digit:2>.txt",
    "<word><Word><Word><digit:0-2>",
    "<upper:2-4>-<digit:1-4>",
)

# Operands and operators for generating code without secrets.
_OPERANDS = (
    "<word>",
    "<lower:1-2>",
    "<|_|__><word>_<word><||_key|_id>",
    "<Word><Word>",
    "<upper:2-8>_<upper:2-8>",
    "<key|keys|pass|token|password|auth|name|id|user|is|None>",
    "<|-><digit:1-4>",
    "<word><+|-|/|_|><digit:1-2>",
    "<0x|0|U+><hex:1-8>",
    "0x<digit:0-2><code:2-4>",
    "<Word><upper:1-3><digit:1-2>",
    "<lower:2-6><8|16|32|64><_|-|><word>",
)
_OPERATORS = (
    *"   \n.,:;=()[]{}'\"%*!<>@#\\|&",
    *(f" {operator} " for operator in ("=", "==", "#", "&", "->", "is")),
    *(": ", ", ", "('", "')", "):\n"),
)

_SECRET_NAME = "<|db_|API_|client_|access-|auth><password|PASSWORD|pwd|pass|secret|SECRET|token|Token|key|KEY>"
_NON_SECRET_NAME = (
    "<|request_|build-><id|ID|sha256|md5|commit|checksum|etag|version|name|user>"
)
# A null character marks where the value is inserted.
_ASSIGNMENT_TEMPLATES = (
    "{}=\0",
    "export {}=\0",
    "{}: \0",
    '{} = "\0"',
    "{} = '\0';",
    '"{}": "\0",',
    "--{} \0",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: <Bearer|Basic> \0",
    "<my|the|das> <password|token|key|Passwort> <is|ist|was> \0",
    "<postgres|https|amqp>://<word>:\0@<word>.<com|net>/<word>",
)


def generate_synthetic_files(seed: int = 0) -> Iterator[AnnotatedText]:
    """Yield short prose, config and code files with fake secrets and hard negatives, indefinitely."""
    rng = Random(seed)
    while True:
        text, spans = "", []
        max_prose_words = rng.choice([0, 0, 3, 8, 20])
        for _ in range(rng.randint(1, 2 if max_prose_words else 4)):
            context, value, is_secret = _random_statement(rng)
            prefix, suffix = fill_template(context, rng).split("\0")
            if not max_prose_words and rng.random() < 0.4:
                text += _random_code_line(rng)
            text += f"{random_prose(rng, rng.randint(0, max_prose_words))} {prefix}".lstrip()
            value = fill_template(value, rng)
            spans += [(len(text), len(text + value))] * is_secret
            text += (
                f"{value}{suffix} {random_prose(rng, rng.randint(0, max_prose_words))}".rstrip()
                + "\n"
            )
        yield text.rstrip() if rng.random() < 0.5 else text, spans


def _random_code_line(rng: Random) -> str:
    terms = (
        fill_template(rng.choice(_OPERANDS), rng)
        + "".join(rng.choices(_OPERATORS, k=n_operators))
        for n_operators in rng.choices([1, 1, 2], k=rng.randint(2, 12))
    )
    return "".join(terms) + "\n"


def _random_statement(rng: Random) -> tuple[str, str, bool]:
    """Sample a context template, a value template and the matching ``is_secret`` label."""
    format_assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format
    format_pem = "-----BEGIN {0}-----\n\0\n-----END {0}-----".format
    pem_bodies = [
        "<base64:64>\n" * n_lines + "<base64:20-40><|=|==>" for n_lines in (1, 2, 4)
    ]
    weights, contexts, values, is_secret = zip(
        (
            5,
            [format_assignment(_SECRET_NAME)],
            _PROVIDER_TOKEN_TEMPLATES[:2]
            + _RANDOM_SECRET_TEMPLATES
            + _PASSWORD_TEMPLATES,
            True,
        ),
        (
            2,
            _SECRET_CONTEXT_TEMPLATES,
            _PROVIDER_TOKEN_TEMPLATES[-1:]
            + _RANDOM_SECRET_TEMPLATES
            + _PASSWORD_TEMPLATES[:2],
            True,
        ),
        (
            3,
            ["\0", "\0<.|,>", "(\0)", format_assignment("<word>")],
            _PROVIDER_TOKEN_TEMPLATES,
            True,
        ),
        (
            1,
            [format_pem("RSA PRIVATE KEY"), format_pem("PRIVATE KEY")],
            pem_bodies,
            True,
        ),
        (1, [format_pem("CERTIFICATE"), format_pem("PUBLIC KEY")], pem_bodies, False),
        (2, [format_assignment(_SECRET_NAME)], _PLACEHOLDER_TEMPLATES, False),
        (
            3,
            [format_assignment(_NON_SECRET_NAME), "<commit|see> \0"],
            _RANDOM_SECRET_TEMPLATES + _NON_SECRET_TEMPLATES[:3],
            False,
        ),
        (5, ["\0", format_assignment("<word>")], _NON_SECRET_TEMPLATES, False),
        (1, ["<the|a> <key|password|secret|token> <is |>\0"], ["<word>"], False),
        strict=True,
    )
    (index,) = rng.choices(range(len(weights)), weights)
    return rng.choice(contexts[index]), rng.choice(values[index]), is_secret[index]


def fit_secret_tagger(
    files: Iterable[AnnotatedText], max_files: int = MAX_FILES
) -> Crf:
    """Fit the tagger on the first ``max_files`` files. A token is secret if it starts in a span."""
    files = list(islice(files, max_files))
    texts = pa.array([text for text, _ in files], pa.string())
    tokens = tokenize(texts)
    if not len(tokens):
        raise ValueError("The annotated files hold no token to learn from.")
    token_counts = tokens.sum_by_text()
    starts, _ = tokens.spans(np.arange(len(tokens)), np.arange(len(tokens)))
    tags = np.full(len(tokens), OUTSIDE)
    for (_, spans), end, n_tokens in zip(
        files, np.cumsum(token_counts), token_counts, strict=True
    ):
        for span in spans:
            first, last = (
                end - n_tokens + np.searchsorted(starts[end - n_tokens : end], span)
            )
            tags[first:last] = [BEGIN, *[INSIDE] * (last - first - 1)]
    return Crf.fit(token_features(texts, tokens), tags, token_counts, N_FEATURES)
