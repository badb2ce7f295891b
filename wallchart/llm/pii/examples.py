"""Labelled training texts for the default detector: random personal data and harmless look-alikes among filler.

Every value is drawn at random from a format, so none of it belongs to anybody.
"""

import random
import re
import string
from collections.abc import Iterator

from wallchart.llm.pii.features import KEY_PREFIXES, iban_remainder
from wallchart.llm.pii.spans import Span, extract_digits, passes_luhn

# Template syntax: <d3> is three characters from alphabet d, <d3-6> is three to six, and <n0-255> is an integer range.
_ALPHABETS = {
    "d": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "B": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*_",
}
_FIELD = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# For each kind: templates that are PII in any context, templates that are PII only after a context cue, and the cues.
_PII_TEMPLATES = {
    "email": (
        "<a3-9>.<d2>@<a4-8>.<a2-3>|<a3-9> [at] <a4-8> [dot] <a2-3>|<a3-9>(at)<a4-8>.<a2-3>|<a3-9> at <a4-8> dot <a2-3>"
        "|<a3-9> AT <a4-8> DOT <a2-3>|<a3-9> @ <a4-8>.<a2-3>|<a2-5>é<a1-3>@<a4-8>.<a3-7>.<a2-3>",
        "",
        "mail |contact |write to |E-Mail: |correo: ",
    ),
    "ip": (
        "<n1-223>.<n0-255>.<n0-255>.<n1-254>|2<x3>:<x4>:<x1-4>:<x4>:<x4>:<x1-4>:<x4>:<x4>|2<x3>:<x3-4>::<x1-4>:<x1-4>",
        "",
        "IP |host |client |login from |address: ",
    ),
    "card": (
        "4<d15>|5<d15>|4<d3> <d4> <d4> <d4>|5<d3>-<d4>-<d4>-<d4>|4<d3>.<d4>.<d4>.<d4>|37<d2> <d6> <d5>|37<d13>",
        "4<d12>",
        "card |Visa |credit card no. |Karte: |tarjeta ",
    ),
    "phone": (
        "+1 (<n200-999>) <d3>-<d4>|(<n200-999>) <d3>-<d4>|<n200-999>-<d3>-<d4>|<n200-999>.<d3>.<d4>|+1-<d3>-<d3>-<d4>"
        "|+<n20-99> <d2-4> <d6-8>|+<n20-99><d9-10>|+33 <d1> <d2> <d2> <d2> <d2>|+<n20-99> <d3> <d3> <d3-4>",
        "<n200-999>-<d4>|0<d2-4> <d6-8>|0<d2-4>/<d6-7>|0<d1> <d2> <d2> <d2> <d2>|<d10>|<d3> <d3> <d3-4>",
        "phone |Tel. |call |call me on |Fax: |mobile: |Telefon |téléphone : ",
    ),
    "ssn": (
        "<n100-899>-<d2>-<d4>",
        "<n100-899> <d2> <d4>|<n100-899><d6>",
        "SSN |SSN: |social security number ",
    ),
    "iban": (
        "DE00<d18>|DE00 <d4> <d4> <d4> <d4> <d2>|GB00 <A4> <d4> <d4> <d4> <d2>|FR00<d23>|NL00<A4><d10>",
        "",
        "IBAN |IBAN: |account |Konto ",
    ),
    "secret": (
        "|".join(
            prefix + ("<B16>" if prefix.isupper() else "<m20-36>")
            for prefix in KEY_PREFIXES
        )
        + "|-----BEGIN <A2-7> PRIVATE KEY-----\n<m20-64>\n<m4-64>\n-----END <A2-7> PRIVATE KEY-----",
        "<x16-64>|<m12-44>|<p8-18>|<a5-9><d1-4>|<A1><a4-9><d1-4>|<A1><a4-9><d1-4>!",
        'password=|Password: |pwd=|token = "|api_key: |secret="|access_token=|Passwort: |API_KEY='
        "|my password is |the password was |the key is |<a4-8>://<a3-8>:|<a4-8>://<a3-8>:",
    ),
}
# Non-PII templates and the context cues that may precede them.
_NON_PII_TEMPLATES = (
    (
        "<n1950-2040>-<n10-12>-<n10-28>|<n1-28>.<n1-12>.<n1950-2040>|<n1-12>/<n1-28>/<n1950-2040>"
        "|<n1900-2030>-<n1900-2030>"
        "|<n1950-2040>-0<n1-9>-<n10-28> <n10-23>:<n10-59>:<n10-59>|<n0-23>:<n10-59>:<n10-59>",
        "on |date: |from |called on ",
    ),
    (
        "<d7-19>|<d7-12>|<d3>-<d7>-<d7>|<d4>-<d4>|<d5>-<d4>|978-<d1>-<d3>-<d5>-<d1>|978<d10>|<A2><d12-20>|<d3>-<d4>",
        "order |invoice no. |ISBN |tracking: |serial |ref. |id=",
    ),
    (
        "<n1-999> <d3> <d3>|<n1-999>.<d3>.<d3>|<n0-180>.<d5-12>|<d1-4> <d1-4> <d1-4> <d1-4>|<d1-3>.<d2> <d1-3>.<d2>"
        "|<n1-99> (<n1950-2040>) <d2-3>-<d2-3>|<n1-120>.<n0-9>.<n256-9999>.<n0-999>",
        "total |price: |version |build ",
    ),
    (
        "<x40>|<x32>|<x7-12>|<x64>|<x8>-<x4>-<x4>-<x4>-<x12>",
        'commit |sha256: |checksum=|id = "|ref: ',
    ),
    (
        "<a6-14>|<a20-36>|<A1><a19-34>|<A20-34>|<a4-9>-<a4-9>-<a6-9>-<d4>|<A4-9>_<A4-9>_<A8-12>|<A1><a5-12>"
        "|https://<a4-9>.<a3>/<a3-9>/<d3-8>|<a3-8> at <a4-8>.<a2-3>|<a3-8>@<d1>.<d1-2>.<d1>",
        'note: |mode=|name = "|see |title: ',
    ),
    (
        "<a4-10>_<a4-9>|<A1><a4-11><d1-4>|<a4-9><d1-4>|<A1><a3-8><A1><a3-8>|<a3-8>-<a3-8>",
        "<a3-9>: |<a3-9>=|<a3-9> = |keyword: |authors: |tokenizer=|monkey: ",
    ),
    (
        "<a2-9>.<a3-9>(<a0-6>)|<a3-8>_<a3-8>(<a0-6>)|<a2-9>.<a3-9>|<a2-8>.<a3-8>_<a3-8>|<a3-9>[<d1>]|${<A3-9>_<A3-6>}",
        "token = |key = |password = |secret: |api_key=",
    ),
    (
        "<a4-12>|<a3-8>-<a3-9>",
        "the password is |the key is |the secret was |token is |key: ",
    ),
)


def _fill_template(templates: str, rng: random.Random) -> str:
    def sample_field(field: re.Match) -> str:
        n = rng.randint(int(field[2]), int(field[3] or field[2]))
        return (
            str(n)
            if field[1] == "n"
            else "".join(rng.choices(_ALPHABETS[field[1]], k=n))
        )

    return _FIELD.sub(sample_field, rng.choice(templates.split("|")))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Generate a random ``(kind, context cue, value)`` tuple. The kind is None for non-PII values."""
    if rng.random() < 0.5:
        templates, cues = rng.choice(_NON_PII_TEMPLATES)
        return (
            None,
            _fill_template(cues, rng) if rng.random() < 0.4 else "",
            _fill_template(templates, rng),
        )
    kind = rng.choice([*_PII_TEMPLATES, "phone", "secret", "secret"])
    standalone_templates, contextual_templates, cues = _PII_TEMPLATES[kind]
    needs_cue = bool(contextual_templates) and rng.random() < 0.4
    value = _with_check_digits(
        kind,
        _fill_template(
            contextual_templates if needs_cue else standalone_templates, rng
        ),
    )
    cue = _fill_template(cues, rng) if needs_cue or rng.random() < 0.3 else ""
    # In URL credentials, even a plain word is a password.
    return kind, cue, _fill_template("<a4-10>|<m6-16>", rng) if "://" in cue else value


def generate_synthetic_examples(
    n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with their ground-truth spans. Values are sometimes adjacent, as they are in lists and tables."""
    rng = random.Random(seed)
    for _ in range(n_examples):
        text, spans = "", []
        for _ in range(3):
            text += "".join(
                _fill_template("<a1-9> |<a1-9> |<a2-9>, |<A1><a1-8> ", rng)
                for _ in range(rng.choice([0, 2, 7]))
            )
            kind, cue, value = _generate_mention(rng)
            text += cue
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            host = (
                _fill_template(
                    "@<a2-9>/<a3-8>|@<a2-9>:<d4>|@<a2-9>|@<a2-9>.<a3-8>/", rng
                )
                if "://" in cue
                else ""
            )
            text += (
                value
                + host
                + '"' * cue.count('"')
                + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
            )
        yield text, spans
