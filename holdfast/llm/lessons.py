"""Generate labelled examples from an unlabelled corpus by inserting synthetic PII into passages.

Each synthetic person or number appears once with a context cue or in a form that matches a PII
pattern, and is then repeated without context. Negative examples are repeated in the same way. The
features of a context-free mention therefore do not reveal its label, and the model has to learn
that similar tokens share a label.
"""

import random
import string
from collections.abc import Iterator

from holdfast.llm.identifiers import Span, is_card_number


def _split_phrases(phrases: str) -> list[str]:
    return phrases.split("|")


# Templates in English, German, French and Spanish; {} is the placeholder for the mention.
_PII_TEMPLATES = {
    "name": _split_phrases(
        "Mr. {}|Mr {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Dear {},|my name is {}|Name: {}|contact {} at"
        "|Contact {}|Regards, {}|Sincerely,\n{}|signed {}|Herr {}|Frau {}|Monsieur {}|Madame {}"
        "|Señor {}|Señora {}"
    ),
    "phone": _split_phrases(
        "call {}|call me on {}|call me at {}|phone {}|Phone: {}|phone number {}|Tel. {}|Tel: {}"
        "|mobile {}|Fax: {}|Telefon {}|téléphone {}|teléfono {}"
    ),
    "card": _split_phrases(
        "card {}|Card: {}|card number {}|Visa {}|Mastercard {}|Kreditkarte {}|carte {}|tarjeta {}"
    ),
}
_PLACE_TEMPLATES = _split_phrases(
    "in {}|near {}|the {}|from {}|at {}|it is {}|{} Street|{} Ltd|nach {}|à {}|en {}"
)
_QUANTITY_TEMPLATES = _split_phrases(
    "order {}|invoice number {}|page {}|No. {}|in {}|on {}|at {}|Total: {}"
)
_PHONE_FORMATS = _split_phrases(
    "###-###-####|(###) ###-####|###.###.####|0## #### ####|0#########"
)
_CARD_FORMATS = _split_phrases(
    "################|#### #### #### ####|####-####-####-####"
)
_OTHER_NUMBER_FORMATS = _split_phrases(
    "#|##|###|####|######|20##-0#-1#|#.#.#|9##.###.#.##|##.##|###-####"
)

# A text fragment and its PII label, or None if it is not PII.
_Piece = tuple[str, str | None]


class _MentionGenerator:
    """Generates synthetic entities, yielding each mention as a list of fragments to insert."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self._choice, self._between = self.random.choice, self.random.randint

    def word(self) -> str:
        syllables = range(self._between(2, 4))
        return "".join(
            self._choice("bdfgklmnprstv") + self._choice("aeiou") for _ in syllables
        )

    def _number(self, number_format: str) -> str:
        return "".join(
            self._choice(string.digits) if char == "#" else char
            for char in number_format
        )

    def _card(self, number_format: str, valid: bool) -> str:
        while True:
            number = self._number(number_format)
            if is_card_number("".join(filter(str.isdigit, number))) == valid:
                return number

    def _said(
        self, templates: list[str], mention: str, label: str | None
    ) -> list[_Piece]:
        prefix, suffix = self._choice(templates).split("{}")
        return [
            (prefix, None),
            (mention, label),
            (suffix or self._choice(["", "", ",", "."]), None),
        ]

    def _echoes(
        self, variants: list[str], label: str | None, max_repeats: int
    ) -> Iterator[list[_Piece]]:
        for _ in range(self._between(0, max_repeats)):
            yield self._said(["{}"], self._choice(variants), label)

    def _proper_noun(self) -> tuple[str, str, list[str]]:
        first = self.word().title()
        last = self.word().title()
        rare_variants = [
            f"{first[0]}. {last}",
            last.upper(),
            f"{first} {self.word().title()} {last}",
        ]
        return (
            first,
            last,
            [first, last, last, *[f"{first} {last}"] * 2, self._choice(rare_variants)],
        )

    def person(self) -> Iterator[list[_Piece]]:
        first, last, variants = self._proper_noun()
        draw = self.random.random()
        if draw < 0.2:
            yield [(f"{first}.{last}@{self.word()}.example".lower(), "email")]
        elif draw < 0.5:
            variants = [last]
            yield self._said(_PII_TEMPLATES["name"], last, "name")
        else:
            yield self._said(_PII_TEMPLATES["name"], f"{first} {last}", "name")
        yield from self._echoes(variants, "name", 6)

    def place(self) -> Iterator[list[_Piece]]:
        _, _, variants = self._proper_noun()
        yield self._said(_PLACE_TEMPLATES, self._choice(variants), None)
        yield from self._echoes(
            self._choice([variants, variants[:1], variants[3:4]]), None, 8
        )

    def heading(self) -> Iterator[list[_Piece]]:
        words = [self.word().title() for _ in range(self._between(1, 8))]
        line = " ".join(self._choice([words, words, words[:1] * len(words)]))
        yield from self._echoes([self._choice([line, line, line.upper()])], None, 3)

    def phone(self) -> Iterator[list[_Piece]]:
        number = self._number(self._choice(_PHONE_FORMATS))
        if self.random.random() < 0.3:
            yield [(f"+{self._between(1, 99)} {number}", "phone")]
        else:
            yield self._said(_PII_TEMPLATES["phone"], number, "phone")
        digits = "".join(filter(str.isdigit, number))
        yield from self._echoes(
            [number, digits, f"{digits[-7:-4]}-{digits[-4:]}"], "phone", 2
        )

    def card(self) -> Iterator[list[_Piece]]:
        valid = self.random.random() < 0.5
        number = self._card(self._choice(_CARD_FORMATS), valid)
        yield self._said(["{}"] if valid else _PII_TEMPLATES["card"], number, "card")
        if self.random.random() < 0.5:
            yield self._said(["ending {}", "ending in {}", "{}"], number[-4:], "card")

    def near_miss(self) -> Iterator[list[_Piece]]:
        """Yield PII the patterns partly or fully miss: accented emails, cards next to numbers."""
        if self.random.random() < 0.5:
            local_part = self.word() + self._choice("äéñöü")
            local_part += self._choice(["", "n", f".{self.word()}"])
            yield [(f"{local_part}@{self.word()}.example", "email")]
        else:
            card = self._card(_CARD_FORMATS[0], valid=True)
            fragments = [(self._number("######"), None), (" ", None), (card, "card")]
            yield fragments[:: self._choice([1, -1])]

    def code(self) -> Iterator[list[_Piece]]:
        alphabet = self._choice(
            [string.hexdigits[:16], string.ascii_uppercase + string.digits]
        )
        code = "".join(self.random.choices(alphabet, k=self._choice([2, 4, 8, 40])))
        yield self._said(['"{}"', "= {}", "({})", "{}"], code, None)

    def quantity(self) -> Iterator[list[_Piece]]:
        number_format = self._choice(
            [
                *_OTHER_NUMBER_FORMATS,
                _PHONE_FORMATS[-1],
                *_CARD_FORMATS,
                _CARD_FORMATS[0],
            ]
        )
        number = self._card(number_format, valid=False)
        yield self._said(self._choice([_QUANTITY_TEMPLATES, ["{}"]]), number, None)
        yield from self._echoes([number], None, 2)


def generate_training_example(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between the passage's words and return the text and PII spans."""
    generator = _MentionGenerator(seed)
    rare_factory = generator.random.choice(
        [generator.heading, generator.card, generator.near_miss, generator.code]
    )
    factories = (
        generator.person,
        generator.place,
        generator.phone,
        generator.quantity,
        generator.quantity,
        rare_factory,
    )
    insertions = [insertion for factory in factories for insertion in factory()]
    words = passage.split()
    words += [generator.word() for _ in range(3 * len(insertions) - len(words))]
    insertions_by_index = dict(
        zip(generator.random.sample(range(len(words)), len(insertions)), insertions)
    )
    text, spans = "", []
    for index, word in enumerate(words):
        for fragment, label in insertions_by_index.get(index, ()):
            if label:
                spans.append(Span(label, len(text), len(text) + len(fragment)))
            text += fragment
        text += f" {word} " if index in insertions_by_index else f"{word} "
    return text, spans
