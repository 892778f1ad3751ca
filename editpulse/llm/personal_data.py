"""Detection of personal data (PII) in text with built-in Spark functions.

A *mention* is a span of text. Its *entity* is a `kind` and a normalized `value`, so that
differently formatted mentions of the same thing resolve to the same entity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amelia Anna Barbara Camille Carmen Chloé Claudia Elizabeth Emily "
    "Emma Fatima Isabel Jennifer Julia Laura Linda Lucía Maria Mary Olivia Patricia Sarah Sophie",
    (
        "Latin",
        "male",
    ): "Ahmed Carlos Daniel David Diego Felix François George Hugo Jacques James "
    "Javier John José Jürgen Klaus Louis Lukas Michael Pablo Peter Robert Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αικατερίνη Αναστασία Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Αθανάσιος Γεώργιος Δημήτριος Ιωάννης Κώστας Νικόλαος Παναγιώτης Χρήστος",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

# Honorifics that precede a name.
_TITLES = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.|Mr|Mrs|Miss|Herr|Frau|Madame|Monsieur|Señor|Señora"
)

# Lowercase particles that may begin a family name.
_PARTICLES = "bin|da|de|de la|del|di|van|van den|van der|von"

_EMAIL = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,10}\p{L}{2,}"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Order matters: the first matching pattern determines a number's kind.
_NUMBER_PATTERNS = {
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"\d{15,16}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{8,15}|\+(?=(?:[ .-]?\d){8})\d{1,3}(?:[ .-]\d{1,8}){2,5}",
}
NUMBER_KINDS = tuple(_NUMBER_PATTERNS)
KINDS = ("email", *_NUMBER_PATTERNS, "given_name", "family_name")

_ANY_NUMBER = rf"(?=[\d+(])(?<!\w)(?:{'|'.join(_NUMBER_PATTERNS.values())})(?!\w)"
_NAME = r"(?:[OD]['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?(?!\p{L})"
_GIVEN = "|".join(ALL_GIVEN_NAMES)
_NEXT_NAME = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{_PARTICLES}) )?(?!(?:{_TITLES}) ){_NAME}"
_FULL_NAME = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLES}) |(?=(?:{_GIVEN}) {_NEXT_NAME}))"
    rf"((?:(?:{_GIVEN}) ){{0,3}}{_NEXT_NAME}(?: (?!(?:{_GIVEN}) ){_NEXT_NAME})?)"
)


def mention_pattern(text: Column) -> Column:
    """Build a per-row regular expression that matches all mentions in `text`.

    A name starts with a title, or with a known given name followed by a capitalized word, and has
    up to two parts beyond its known given names. Each part of a detected name then matches anywhere
    in the same text, even on its own. Initials and particles such as "van" may appear between the
    parts but are not mentions themselves.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME), 1), " ")
    name_parts = F.array_distinct(F.regexp_extract_all(full_names, F.lit(_NAME), 0))
    alternation = F.array_join(F.sort_array(name_parts, False), "|")
    name_pattern = F.regexp_replace(
        alternation, "^.+", r"(?=\\p{Lu})(?<!\\p{L})(?:$0)(?!\\p{L})"
    )
    email_pattern = F.when(text.contains("@"), _EMAIL)
    return F.concat_ws(
        "|", email_pattern, F.lit(_ANY_NUMBER), F.nullif(name_pattern, F.lit(""))
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as one of `KINDS`."""
    kind = F.when(mention.contains("@"), "email")
    for number_kind, pattern in _NUMBER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), number_kind)
    return kind.when(mention.isin(ALL_GIVEN_NAMES), "given_name").otherwise(
        "family_name"
    )


def extract_digits(mention: Column) -> Column:
    """Strip all non-digit characters from a mention."""
    return F.regexp_replace(mention, r"\D", "")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical entity value. Country codes are stripped from phone numbers."""
    national_number = F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)", "")
    return (
        F.when(kind == "email", F.lower(mention))
        .when(kind == "phone", F.right(extract_digits(national_number), F.lit(10)))
        .when(kind == "ip", F.regexp_replace(mention, r"\b0+(?=\d)", ""))
        .when(kind.isin(*NUMBER_KINDS), extract_digits(mention))
        .otherwise(mention)
    )
