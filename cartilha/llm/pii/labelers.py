"""High-recall patterns that generate candidate PII mentions, and the labeling functions that vote on them.

Each labeler is a weak signal that is never sufficient on its own. It checks one property of a mention: its format
(regex), its words (gazetteer) or the surrounding text (context). It casts a positive or negative vote when the
check matches, and abstains otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.llm.pii import gazetteers
from cartilha.llm.pii.rules import DIGIT, Test, is_card_number

FOR, AGAINST = 1, -1


@dataclass(frozen=True)
class Labeler:
    name: str
    side: int
    applies: Test

    def vote(self, mention: Column) -> Column:
        """Return the labeler's polarity (``side``) if it applies to the mention, or 0 to abstain."""
        return F.when(self.applies(mention), self.side).otherwise(0)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates PII candidates from matches of ``pattern``. ``needs`` is a prefilter regex found in every match."""

    kind: str
    pattern: str
    needs: str
    labelers: tuple[Labeler, ...]


def regex_labeler(name: str, polarity: int, pattern: str) -> Labeler:
    """Build a labeler that votes when the mention contains a match for ``pattern``."""
    return Labeler(
        f"regex:{name}", polarity, lambda mention: mention["text"].rlike(pattern)
    )


def gazetteer_labeler(
    name: str, polarity: int, words: Sequence[str], template: str = r"\b{}\b"
) -> Labeler:
    """Build a labeler that votes when any of ``words``, inserted into ``template``, matches the mention ignoring case."""
    pattern = "(?iU)" + template.replace("{}", f"(?:{'|'.join(words)})")
    return Labeler(
        f"gazetteer:{name}", polarity, lambda mention: mention["text"].rlike(pattern)
    )


def context(
    name: str, polarity: int, keywords: Sequence[str], words_between: int = 2
) -> Labeler:
    """Build a labeler that votes when a keyword precedes the mention, separated by at most ``words_between`` words."""
    pattern = rf"(?iU)\b(?:{'|'.join(keywords)})(?:\W+\w+){{0,{words_between}}}\W*$"
    return Labeler(
        f"context:{name}", polarity, lambda mention: mention["before"].rlike(pattern)
    )


_NON_PII_ID_CONTEXT = context(
    "thing",
    AGAINST,
    "invoice isbn order part pedido serial sku tracking version".split(),
)

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_PROPER_NAME_PATTERN = (
    f"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}"
)
_NOT_TITLE_LOOKAHEAD = f"(?!(?iu:{'|'.join(gazetteers.TITLES)}) )"
_AT = r"(?: at | ?\[at\] ?| ?\(at\) ?)"
_DOT = r"(?: dot | ?\[dot\] ?| ?\(dot\) ?)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}}){_NOT_TITLE_LOOKAHEAD}{_CAPITALISED_WORD_PATTERN}(?: (?:d[aeo]s? |v[ao]n )?{_CAPITALISED_WORD_PATTERN}){{1,3}}",
        " ",
        (
            gazetteer_labeler("given_name", FOR, gazetteers.GIVEN_NAMES, r"\b{} "),
            gazetteer_labeler("family_name", FOR, gazetteers.FAMILY_NAMES, r" {}\b"),
            context(
                "title",
                FOR,
                [*gazetteers.TITLES, "dear", "name is", "nome", "signed"],
                words_between=0,
            ),
            gazetteer_labeler("place_or_body", AGAINST, gazetteers.NON_PERSON_WORDS),
            regex_labeler("repeated_word", AGAINST, r"(?U)\b(\w++) \1\b"),
        ),
    ),
    CandidateGenerator(
        "phone_number",
        r"(?=[0-9(+])(?<![\w.-])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![\w-])",
        DIGIT,
        (
            regex_labeler("area_code", FOR, r"\([0-9]+\)"),
            regex_labeler("line_number", FOR, r"[0-9]{3}-[0-9]{4}$"),
            gazetteer_labeler("calling_code", FOR, gazetteers.CALLING_CODES, r"^\+{} "),
            context(
                "phone",
                FOR,
                "call celular fax mobile phone tel telefon telefone teléfono téléphone".split(),
            ),
            _NON_PII_ID_CONTEXT,
        ),
    ),
    CandidateGenerator(
        "card_number",
        r"(?=[0-9])(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?!\w)",
        DIGIT,
        (
            Labeler(
                "regex:check_digit",
                FOR,
                lambda mention: is_card_number(mention["text"]),
            ),
            gazetteer_labeler("issuer", FOR, gazetteers.CARD_PREFIXES, "^{}"),
            context(
                "card",
                FOR,
                "amex card carte cartão karte mastercard tarjeta visa".split(),
            ),
            _NON_PII_ID_CONTEXT,
        ),
    ),
    CandidateGenerator(
        "national_id",
        r"(?=[0-9])(?<![\w.-])[0-9]{3}(?:[ -][0-9]{2}[ -][0-9]{4}|\.?[0-9]{3}\.?[0-9]{3}-[0-9]{2})(?![\w-])",
        DIGIT,
        (
            regex_labeler(
                "official_layout", FOR, r"^(?!000|666|9)...-..-....$|^...\....\....-..$"
            ),
            context("document", FOR, ["cpf", "social security", "ssn", "taxpayer"]),
            _NON_PII_ID_CONTEXT,
        ),
    ),
    CandidateGenerator(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![\w/-])",
        DIGIT,
        (
            regex_labeler("living_memory", FOR, r"\b(?:19[2-9]|20[0-2])[0-9]\b"),
            context(
                "birth",
                FOR,
                "birth birthday born dob geboren nacimiento nascid[ao] nascimento née?".split(),
            ),
            context(
                "record",
                AGAINST,
                "due expires posted published released updated".split(),
            ),
        ),
    ),
    CandidateGenerator(
        "address",
        rf"(?<![\p{{L}}0-9])(?:[0-9]{{1,5}} {_PROPER_NAME_PATTERN}|{_PROPER_NAME_PATTERN}, [0-9]{{1,5}}\b)",
        DIGIT,
        (
            gazetteer_labeler("street", FOR, gazetteers.STREET_WORDS),
            context(
                "home",
                FOR,
                "address adresse dirección endereço habite live lives mora vive wohnt".split(),
            ),
            _NON_PII_ID_CONTEXT,
        ),
    ),
    CandidateGenerator(
        "spelled_email",
        rf"(?<![\w.])[\w.]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        "dot",
        (
            regex_labeler("brackets", FOR, r"[\[(]at[\])]"),
            gazetteer_labeler("domain", FOR, gazetteers.TOP_LEVEL_DOMAINS, r"\b{}$"),
            context("mail", FOR, "contact email mail reach write".split()),
        ),
    ),
    CandidateGenerator(
        "password",
        r"""(?<=[=:] ?"?)[^\s"',;=:]{6,}+""",
        "[=:]",
        (
            context(
                "password",
                FOR,
                "contraseña passwd password passwort pwd senha".split(),
                words_between=0,
            ),
            regex_labeler("letters_and_digits", FOR, r"^(?=.*[0-9]).*\p{L}"),
            gazetteer_labeler(
                "placeholder", AGAINST, gazetteers.PLACEHOLDERS, r"^\W*+{}\W*$"
            ),
        ),
    ),
)
