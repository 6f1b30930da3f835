"""Lowercase gazetteers for the labeling functions. They are intentionally short, since each contributes only one vote."""

# Common given names in English, Portuguese, Spanish, French and German.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara beatriz camille carlos carmen catherine charles daniel david elizabeth
    emily emma fernanda francisco françois gabriel hans isabel james jane javier jean jennifer john jorge joseph
    josé joão juan julia juliana jürgen klaus laura linda lucas lucía luis luiz manuel maria marie mary maría
    michael michel monika nathalie patricia paul paulo pedro peter philippe pierre rafael richard robert sabine
    sarah sophie stefan susan thomas ursula william wolfgang
""".split()

# Common family names in the same languages.
FAMILY_NAMES = """
    almeida alves becker bernard brown costa davis dubois durand fernández ferreira fischer garcia garcía gomes
    gonzález hernández hoffmann johnson jones lefebvre lima lópez martin martínez meyer miller moreau müller
    oliveira pereira pérez ribeiro rodrigues rodríguez santos schmidt schneider silva smith souza sánchez taylor
    wagner weber williams wilson
""".split()

TITLES = "dona dr dra frau herr madame mme monsieur mr mrs ms prof señor señora sr sra".split()

# Words indicating that a capitalised phrase names a location or an organisation.
NON_PERSON_WORDS = """
    airport avenida avenue bank company escola foundation hospital hotel inc institute license ltd museum park road
    rua saint san school street são university
""".split()

STREET_WORDS = """
    allee ave avenida avenue boulevard calle drive lane platz praça road rua rue strasse straße street
""".split()

TOP_LEVEL_DOMAINS = "br com de edu es fr gov io net org pt uk".split()

# Issuer prefixes for Visa, Mastercard, American Express, JCB and Discover cards.
CARD_PREFIXES = "4 51 52 53 54 55 34 37 35 6011 65".split()

CALLING_CODES = "1 33 34 39 41 44 49 52 54 55 81 86 91 351".split()

# Password placeholders commonly used in examples and forms.
PLACEHOLDERS = (
    "changeme example hidden none null password redacted required string".split()
)
