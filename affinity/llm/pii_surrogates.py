"""Synthetic annotated sentences for training the PII tagger when no real data is available.

All values are randomly generated. Hard negatives, such as versions, prices and titles, teach the
tagger what not to tag.
"""

import random
import string
from collections.abc import Callable, Iterator

from affinity.llm.pii_patterns import PII_KINDS, Span, is_iban, passes_luhn

GIVEN_NAMES = frozenset("""
    Ahmed Aisha Alice Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Brian Camille Carlos Carmen
    Charles Chloe Christopher Claire Daniel David Diego Elena Elizabeth Emily Emma Fatima Francesca
    George Giulia Hannah Hans Helen Hiroshi Isabel Ivan James Jane Javier Jean Jennifer Jessica John
    Jose Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Lucas Luis Margaret Maria Marie Mary
    Matthew Michael Miguel Mohammed Nancy Nicolas Olga Olivia Omar Pablo Patricia Paul Pedro Peter
    Pierre Priya Rahul Richard Robert Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula
    Wei William Yuki
    """.split())
STREET_WORDS = frozenset(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Terrace Way".split()
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Template placeholders: # is a digit, ^ a nonzero digit, % a hex digit, & an uppercase letter or
# digit, and ~ any letter or digit. Fields in braces are filled by ``_SurrogateGenerator``.
_VALUE_TEMPLATES = {
    "email": "{word}@{word}.com|{word}.{word}@{word}.org|{word}##@{word}#.{word}.net|"
    "{word}_{word}@{word}-{word}.co.uk|{Given}.{Word}@{word}.de|{word}.#+{word}@{word}.io",
    "ip": "{byte}.{byte}.{byte}.{byte}|{byte}.{byte}.{byte}.{byte}|2001:db8:%%%%::%%%|"
    "2###:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|fe80::%%%%:%%%:%%%%",
    "card": "4###############|5### #### #### ####|4###-####-####-####|37## ###### #####|"
    "34#############",
    "phone": "+1 (^##) 555-####|+^# ^# #### ####|(^##) 555-####|^##-555-####|^##.555.####|"
    "+^##########|+33 ^ ## ## ## ##|0^## ### ####|+^# ^##-###-####",
    "iban": "DE## #### #### #### #### ##|GB## WEST #### #### #### ##|FR#########################|"
    "ES## #### #### #### #### ####|NL##ABNA##########",
    "ssn": "^##-##-####",
    "secret": "AKIA&&&&&&&#&&&&&&&&|ghp_~~~~~~~~~~~~~~~~~#~~~~~~~~~~~~~~~~~~|"
    "sk-~~~~~~~~~~~#~~~~~~~~~~~~~~~~~~~~|{key}|{key}|{key}",
    "address": "^## {Word} {Street}|^# {Word} {Word} {Street}|^### {Given} {Street}|"
    "^ {Word} {Street}",
    "name": "{Given} {Word}|{Given} {Word}|{Given} {Letter}. {Word}|{Given} {Given} {Word}|"
    "{Given} {Compound}|{Given} {Compound}|{GIVEN} {SURNAME}|{GIVEN} {SURNAME}",
}
# Templates that count as PII only after a context cue of their kind, and as negatives otherwise.
_CUED_VALUE_TEMPLATES = {
    "secret": "%%%%#%%%%a%%%%%%|{hash}|{hash}|~~~~#~~~~~~~|{Word}####|{word}##",
    "birth_date": "19##-0^-1#|1#/0^/19##|2#.0^.200#",
    "name": "{Word} {Word}|{Word} {Word}|{Word} {Word}|{Word} {Compound}",
    "phone": "^##555####|555-####",
}
_CUES = {
    "email": "write to |email: |mailto:|<",
    "ip": "from host |ip=|address ",
    "card": "card number |paid with |visa: ",
    "phone": "call |phone: |tel. |fax |call me at |mobile ",
    "iban": "IBAN |account: |transfer to ",
    "ssn": "SSN |social security number ",
    "secret": 'password=|password: |passwd=|my password is |token=|token = "|api_key="|secret: |'
    "Bearer |secret_key = '",
    "address": "lives at |address: |ship to ",
    "birth_date": "born on |date of birth: |DOB |born ",
    "name": "my name is |Mr. |Mrs. |Dr. |Ms |Dear |name: |signed by |Prof. ",
}
_NEGATIVE_TEMPLATES = (
    "^|^#|^##|19##|20##|^.#|^.#.##|v^.#.#|$^##.##|^,###,###|##:##|^#th|page ^#|(19##)|19##-20##|"
    "^#####|^########|ISBN 978-#-##-######-#|3##.^#.4##.#|^.#.#.##.#|^# ^# ^## ^|^#.######|"
    "{no_card}|{Word} ^.#|{Word} ^#|^# {Word} {Word}|{Word} {Word}|{Word} {Word} {Word}|"
    "The {Word} {Word}|{Word} {Word}, {Word} ^.#|{WORD} {Word} {Word} {Word}|{stutter}|{stutter}|"
    "{heading}|{heading}|{word}. {Word} {Word}|{word}. {Word} The|{Word} {Word} {word}|"
    "{WORD} {WORD}-{WORD} ^.#|commit {hash}|sha1={hash}|{word}_#|@{word}|{word}#.{word}|&&-####"
)
_COMMON_WORDS = (
    "the of and to in a is was it for on with as at by this that from de la und".split()
)
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.digits[1:],
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + "234567",
    "~": string.ascii_letters + string.digits,
}


def generate_surrogate_sentences(
    n_sentences: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with one or two PII values or negatives each, along with their PII spans."""
    rng = _SurrogateGenerator(seed)
    for _ in range(n_sentences):
        prefix = rng.choice(["", rng["Word"] + " "]) + rng.filler()
        # A value may also appear at the very start or end of a text.
        text = rng.choice(["", prefix, prefix, prefix])
        spans = []
        for _ in range(rng.choice([1, 1, 2])):
            kind, cue, value = rng.mention()
            text += cue
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            suffix = (
                cue[-1]
                if cue.endswith(("'", '"'))
                else rng.choice(["", "", "", *".,;!)"])
            )
            mention_end = len(text) + len(value) + len(suffix)
            text += f"{value}{suffix} {rng.filler()}"
        yield text[: rng.choice([mention_end, None, None, None])].rstrip(), spans


class _SurrogateGenerator(random.Random):
    def mention(self) -> tuple[str | None, str, str]:
        """Return a random PII kind (``None`` for a negative), the preceding cue and the value."""
        draw = self.random()
        if draw < 0.35:
            return None, "", self.fill(_NEGATIVE_TEMPLATES)
        if draw < 0.65:
            kind = self.choice(["secret", *_CUED_VALUE_TEMPLATES])
            value = self.fill(_CUED_VALUE_TEMPLATES[kind])
            return (
                (None, "", value)
                if draw < 0.45
                else (kind, self.fill(_CUES[kind]), value)
            )
        kind = self.choice(
            ["name", *(kind for kind in PII_KINDS if kind in _VALUE_TEMPLATES)]
        )
        value = self.fill(
            _VALUE_TEMPLATES[kind],
            {"card": passes_luhn, "iban": is_iban}.get(kind, bool),
        )
        return kind, self.fill(_CUES[kind]) if self.random() < 0.25 else "", value

    def fill(self, templates: str, is_valid: Callable[[str], bool] = bool) -> str:
        """Pick one of the pipe-separated templates and fill it, retrying until it is valid."""
        template = self.choice(templates.split("|"))
        while True:
            value = "".join(
                self.choice(_PLACEHOLDER_ALPHABETS.get(c, c)) for c in template
            ).format_map(self)
            if is_valid(value):
                return value

    def filler(self) -> str:
        """Generate up to four filler words, occasionally capitalised, uppercased or punctuated."""
        apply_case = self.choices([str.lower, str.capitalize, str.upper], [8, 1, 1])[0]
        words = (
            self.choice([self.word(), self.choice(_COMMON_WORDS)]) for _ in range(4)
        )
        return apply_case(
            "".join(f"{word}{self.mark()} " for word in words if self.random() < 0.6)
        )

    def mark(self) -> str:
        return self.choices(["", ".", ",", "!!", "?", "**"], [12, 4, 2, 1, 1, 1])[0]

    def word(self) -> str:
        pools = ["bcdfghklmnprstvw", "aeiou"] * 5
        return "".join(
            map(self.choice, pools[self.randrange(2) : self.randint(3, len(pools))])
        )

    def key(self) -> str:
        """Generate an access key whose body is restricted to letters half of the time."""
        prefix = self.choice(KEY_PREFIXES)
        letters = string.ascii_uppercase if prefix.isupper() else string.ascii_letters
        length = 16 if prefix.isupper() else self.randint(20, 40)
        return prefix + "".join(
            self.choices(letters + self.choice(["", string.digits]), k=length)
        )

    def __getitem__(self, field: str) -> object:
        return {
            "word": self.word,
            "Word": lambda: self.word().title(),
            "WORD": lambda: self.word().upper()[:4],
            "Letter": lambda: self.choice(string.ascii_uppercase),
            "Given": lambda: self.choice(sorted(GIVEN_NAMES)),
            "GIVEN": lambda: self["Given"].upper(),
            "SURNAME": lambda: self.word().upper(),
            "Compound": lambda: self.fill("O'{Word}|D'{Word}|Mc{Word}|{Word}-{Word}"),
            "key": self.key,
            "Street": lambda: self.choice(sorted(STREET_WORDS)),
            "byte": lambda: self.randrange(self.choice([10, 256, 256, 256])),
            "hash": lambda: self.randbytes(self.randint(8, 32)).hex(),
            "no_card": lambda: self.fill(
                _VALUE_TEMPLATES["card"], lambda value: not passes_luhn(value)
            ),
            "stutter": lambda: f"{self.word().title()}{self.mark()} "
            * self.randint(2, 6),
            "heading": lambda: "".join(
                f"{self.word().title()}{self.mark()} " for _ in range(4)
            ),
        }[field]()
