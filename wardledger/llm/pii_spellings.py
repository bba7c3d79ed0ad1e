"""Format templates for generating synthetic PII and hard negatives as training data."""

import string
from itertools import product
from random import Random
from typing import NamedTuple


class ValueFormat(NamedTuple):
    """A format for values of one PII `kind`, or for non-PII values when `kind` is None.

    Placeholders in `template`: 9 is a digit, N an integer up to 255, W a word, M an email local part, T a top-level
    domain, H a hex string and U an uppercase alphanumeric code. If `needs_cue` is set, the label applies only
    when the value follows a context cue.
    """

    kind: str | None
    template: str
    needs_cue: bool = False


_BRACKETS = ("[]", "()", "{}", "<>")
_MAILBOX_TEMPLATES = ("W", "W", "W.W", "W_W", "W-W", "W9", "W.W99", "WN", "W+W")
_TOP_LEVEL_DOMAINS = (
    "com",
    "com",
    "org",
    "net",
    "edu",
    "de",
    "fr",
    "es",
    "uk",
    "io",
    "info",
)

# Context words that precede a value of each kind.
CUES = {
    "email": (
        "email: ",
        "e-mail ",
        "mail ",
        "write to ",
        "contact ",
        "contact: ",
        "or ",
        "from ",
    ),
    "ip": ("ip ", "ip: ", "host ", "server ", "address ", "from ", "at "),
    "card": ("card ", "card: ", "card no. ", "visa ", "paid with ", "cc "),
    "phone": (
        "tel ",
        "tel. ",
        "tel: ",
        "phone ",
        "phone: ",
        "call ",
        "fax ",
        "mobile ",
        "telefon ",
    ),
    None: (
        "order ",
        "order: ",
        "ref ",
        "id ",
        "no. ",
        "version ",
        "total ",
        "isbn ",
        "on ",
        "at ",
        "from ",
        "see ",
    ),
}

_NON_PII_TEMPLATES = (
    "N",
    "9999",
    "99999",
    "9.9",
    "9.9.",
    "9.",
    "9.9.9",
    "v9.99",
    "N.99",
    "$N.99",
    "9,999",
    "9,999,999",
    "9 999 999",
    "N%",
    "9999-99-99",
    "2099-09-09",
    "99/99/9999",
    "09/09/2099",
    "99.99.9999",
    "09.09.2099",
    "99:99",
    "99:99:99",
    "(9999)",
    "[N]",
    "9999-9999",
    "1999 1999",
    "N-N",
    "N N",
    "N, N, N",
    "99999999",
    "9999999999",
    "999-9-99-999999-9",
    "(W)",
    "[W]",
    "{W}",
    "<W>",
    "W (W) W",
    "W [W] W",
    "W(W)",
    "W[N]",
    "W.T",
    "www.W.T",
    "W.W",
    "W-W",
    "W_W",
    "@W",
    "W at W",
    "W at W",
    "W at W.T",
    "W at W. W",
    "W at 99:99",
    "W dot W",
    "W dot T",
    "W W W dot T",
    "W @ N",
    "H",
    "W=H",
    'W = "H"',
    "U",
    "U",
    "W!!",
    "W###",
    "W%%%",
    "W***",
    "W&&&",
    "W$$$",
    "W | W",
)
# Digit strings that are either phone numbers or non-PII, depending on the preceding cue.
_AMBIGUOUS_TEMPLATES = [
    prefix + "9" * num_digits for prefix, num_digits in product("092", range(7, 12))
]


def _obfuscated_variants(word: str) -> list[str]:
    """Return the word padded with spaces, and wrapped in each bracket type with and without padding."""
    return [
        f" {word} ",
        *(
            f"{pad}{left}{word}{right}{pad}"
            for (left, right), pad in product(_BRACKETS, ("", " "))
        ),
    ]


def _build_email_formats() -> list[ValueFormat]:
    """Build email formats, excluding a plain "at" before a plain domain, which usually refers to a website."""
    at_variants = ["@", " @ ", "_at_", "-at-", *_obfuscated_variants("at")]
    dot_variants = [".", "[.]", "(.)", *_obfuscated_variants("dot")]
    pairs = [
        (at, dot)
        for at, dot in product(at_variants, dot_variants)
        if (at, dot) != (" at ", ".")
    ]
    # Unbracketed separators are a weaker signal, so generate more hostname variants for them.
    unbracketed_pairs = [
        (at, dot) for at, dot in pairs if at == " at " or dot in (".", " dot ")
    ]
    templates = [f"M{at}W{dot}T" for at, dot in pairs]
    templates += [
        f"M{at}{host}{dot}T"
        for at, dot in unbracketed_pairs
        for host in ("W-W", "W9", f"W{dot}W")
    ]
    templates += [
        f"{local_part} at W dot T" for local_part in ("W", "W.W", "W9", "W dot W")
    ]
    return [ValueFormat("email", template) for template in templates]


def _build_number_formats(
    kind: str, groupings: list[str], separators: list[str]
) -> list[ValueFormat]:
    return [
        ValueFormat(kind, groups.replace(" ", separator))
        for groups, separator in product(groupings, separators)
    ]


def _build_phone_formats() -> list[ValueFormat]:
    national = [
        "999 999 9999",
        "1 999 999 9999",
        "099 9999 9999",
        "0999 999 9999",
        "09 99 99 99 99",
        "999 99 99 99",
    ]
    national += [
        "099 99999999",
        "0999 9999999",
        "09999 999999",
        "0999 999 999",
        "099 999 99 99",
    ]
    international = [
        "9 999 999 9999",
        "99 99 9999 9999",
        "99 999 9999999",
        "99 9 99 99 99 99",
        "999 999 999 999",
    ]
    bracketed = [
        "(999) 999-9999",
        "(999) 999 9999",
        "(999)999-9999",
        "(999) 999.9999",
        "(099) 9999 9999",
    ]
    bracketed += [
        "(0999) 9999999",
        "+9 (999) 999-9999",
        "+99 (0)99 9999 9999",
        "999 999-9999",
        "0999 / 9999999",
    ]
    return [
        *_build_number_formats("phone", national, [" ", "-", ".", "/"]),
        *_build_number_formats(
            "phone",
            [prefix + groups for prefix, groups in product(("+", "00"), international)],
            [" ", "-", "."],
        ),
        *_build_number_formats(
            "phone", [*bracketed, "+99999999999", "+999999999999"], [" "]
        ),
        *(
            ValueFormat("phone", template, needs_cue=True)
            for template in _AMBIGUOUS_TEMPLATES
        ),
    ]


VALUE_FORMATS = (
    *_build_email_formats(),
    *_build_number_formats(
        "ip",
        ["N N N N"],
        [".", *_obfuscated_variants("."), *_obfuscated_variants("dot")],
    ),
    *_build_number_formats(
        "card",
        ["9999 9999 9999 9999", "9999 999999 99999", "9999 999999 9999"],
        [*" -./_", "", " - ", "  "],
    ),
    *_build_phone_formats(),
    *(ValueFormat(None, template) for template in _NON_PII_TEMPLATES),
    *(ValueFormat(None, template, needs_cue=True) for template in _AMBIGUOUS_TEMPLATES),
)


def fill_template(template: str, rng: Random, vocabulary: list[str]) -> str:
    """Generate a random value from a template.

    About half the words come from `vocabulary`, so the tagger cannot identify synthetic values by their letters alone.
    """

    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def fill_placeholder(character: str) -> str:
        match character:
            case "9":
                return rng.choice(string.digits)
            case "N":
                return str(rng.randrange(rng.choice((10, 256, 256))))
            case "W":
                return (
                    rng.choice(vocabulary)
                    if vocabulary and rng.random() < 0.5
                    else generate_string(string.ascii_lowercase, 2, 9)
                )
            case "M":
                return fill_template(rng.choice(_MAILBOX_TEMPLATES), rng, vocabulary)
            case "T":
                return rng.choice(_TOP_LEVEL_DOMAINS)
            case "H":
                return generate_string("0123456789abcdef", 12, 40)
            case "U":
                return generate_string(string.ascii_uppercase + string.digits, 6, 20)
        return character

    return "".join(map(fill_placeholder, template))
