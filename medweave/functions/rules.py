"""The medicine rule set, supplied as data.

Every list below holds values that the linking results depend on: changing
an entry changes which descriptions match. They are kept as plain text, in
the order in which they are applied, so that a reviewer can read them as the
rule book they are. Patterns are Java regular expressions (Spark's dialect);
``\\b`` is rewritten to an ASCII word boundary by :func:`ascii_word_boundaries`.
"""

from __future__ import annotations

# Interchangeable wordings: (pattern, replacement), applied in this order to
# descriptions and vocabulary names alike.
SYNONYM_RULES: list[tuple[str, str]] = [
    (r"modified[- ]release|sustained[- ]release|extended[- ]release|time[- ]release"
     r"|prolonged[- ]release|\bm\/?\.?r\b|\bs\/?\.?r\b", "modified-release"),
    (r"\bsugar[- ]free\b|\bs\.?f\b", "sugar free"),
    (r" & ", " and "),
    (r"tablets? sugar\s?-?coated|tablets? film\s?-?coated|sugar\s?-?coated tablets?"
     r"|film\s?-?coated tablets?", "oral tablet"),
    (r"gastro-resistant|enteric coated|e/c|gastro-res", "gastro resistant"),
    (r"non-coated", "uncoated"),
]

# Dose-form wording: (pattern, replacement), in order. The "in" rule turns
# "50mg in 1ml" into "50mg / 1ml" but leaves "7mg in 24 hours" alone. The two
# markup rules strip a CDATA wrapper that some senders leave around the text.
FORM_RULES: list[tuple[str, str]] = [
    (r"topical", " "),
    (r"inh ", "dose"),
    (r"nebuliser solution", "nebuliser liquid"),
    (r"capsule\s?\(gastro-resistant\)", "gastro-resistant tablet"),
    (r"capsule\s?\(modified release\)", "modified-release capsule"),
    (r"tablet\s?\(chewable\)", "chewable tablet"),
    (r"tablet\s?\(gastro-resistant\)", "gastro-resistant tablet"),
    (r"tablet\s?\(soluble\)", "soluble tablet"),
    (r"\bsf\b", "sugar free"),
    (r"\bgf\b", "gluten free"),
    (r"\btts\b", "transdermal patches"),
    (r"\bpreserv\b", "preservative"),
    (r"\bcfc-free\b", "cfc free"),
    (r"\bpatch\b", "patches"),
    (r"\btablet\b", "tablets"),
    (r"\bsuppository\b", "suppositories"),
    (r"\bcapsule\b", "capsules"),
    (r"([a-z]\s)in(\s(?!24\s?h)\d)", "$1/$2"),
    (r"  ", " "),
    (r"<!\[cdata\[", ""),
    (r"\]\]>", ""),
    (r"non adhesive", "non-adhesive"),
]

# Brand hyphenations: (pattern, replacement), in order.
BRAND_HYPHEN_RULES: list[tuple[str, str]] = [
    (r"\badcal\s?\-?d3\b", "adcal-d3"),
    (r"\bfultium\s?\-?d3\b", "fultium-d3"),
    (r"\bbetnovate\s?\-?c\b", "betnovate-c"),
    (r"\bbetnovate\s?\-?n\b", "betnovate-n"),
    (r"\baugmentin\s?\-?duo\b", "augmentin-duo"),
    (r"\bbetaloc\s?\-?sa\b", "betaloc-sa"),
    (r"\btimoptol\s?\-?la\b", "timoptol-la"),
]

# Former ingredient names and their current names: (old, current), in order.
# Matched as literal phrases between word boundaries, so that a current name
# that contains an old one ("levothyroxine sodium") is left unchanged.
OLD_SPELLINGS: list[tuple[str, str]] = [
    ("amethocaine", "tetracaine"),
    ("aminacrine", "aminoacridine"),
    ("amoxycillin", "amoxicillin"),
    ("amphetamine", "amfetamine"),
    ("amylobarbitone sodium", "amobarbital sodium"),
    ("beclomethasone", "beclometasone"),
    ("bendrofluazide", "bendroflumethiazide"),
    ("benzhexol", "trihexyphenidyl"),
    ("benzphetamine", "benzfetamine"),
    ("benztropine", "benzatropine"),
    ("busulphan", "busulfan"),
    ("butobarbitone", "butobarbital"),
    ("carticaine", "articaine"),
    ("cephalexin", "cefalexin"),
    ("cephradine", "cefradine"),
    ("chloral betaine", "cloral betaine"),
    ("chlorbutol", "chlorobutanol"),
    ("chlormethiazole", "clomethiazole"),
    ("chlorpheniramine", "chlorphenamine"),
    ("chlorthalidone", "chlortalidone"),
    ("cholecalciferol", "colecalciferol"),
    ("cholestyramine", "colestyramine"),
    ("clomiphene", "clomifene"),
    ("colistin sulphomethate sodium", "colistimethate sodium"),
    ("corticotrophin", "corticotropin"),
    ("cyclosporin", "ciclosporin"),
    ("cysteamine", "mercaptamine"),
    ("danthron", "dantron"),
    ("dexamphetamine", "dexamfetamine"),
    ("dibromopropamidine", "dibrompropamidine"),
    ("dicyclomine", "dicycloverine"),
    ("dienoestrol", "dienestrol"),
    ("dimethicone(s)", "dimeticone"),
    ("dimethyl sulphoxide", "dimethyl sulfoxide"),
    ("dothiepin", "dosulepin"),
    ("doxycycline hydrochloride (hemihydrate hemiethanolate)", "doxycycline hyclate"),
    ("eformoterol", "formoterol"),
    ("ethamsylate", "etamsylate"),
    ("ethinyloestradiol", "ethinylestradiol"),
    ("ethynodiol", "etynodiol"),
    ("flumethasone", "flumetasone"),
    ("flupenthixol", "flupentixol"),
    ("flurandrenolone", "fludroxycortide"),
    ("frusemide", "furosemide"),
    ("guaiphenesin", "guaifenesin"),
    ("hexachlorophane", "hexachlorophene"),
    ("hexamine hippurate", "methenamine hippurate"),
    ("hydroxyurea", "hydroxycarbamide"),
    ("indomethacin", "indometacin"),
    ("lignocaine", "lidocaine"),
    ("methotrimeprazine", "levomepromazine"),
    ("methyl cysteine", "mecysteine"),
    ("methylene blue", "methylthioninium chloride"),
    ("methicillin", "meticillin"),
    ("mitozantrone", "mitoxantrone"),
    ("nicoumalone", "acenocoumarol"),
    ("oestradiol", "estradiol"),
    ("oestriol", "estriol"),
    ("oestrone", "estrone"),
    ("oxpentifylline", "pentoxifylline"),
    ("phenobarbitone", "phenobarbital"),
    ("pipothiazine", "pipotiazine"),
    ("polyhexanide", "polihexanide"),
    ("pramoxine", "pramocaine"),
    ("procaine penicillin", "procaine benzylpenicillin"),
    ("prothionamide", "protionamide"),
    ("quinalbarbitone", "secobarbital"),
    ("riboflavine", "riboflavin"),
    ("salcatonin", "calcitonin (salmon)"),
    ("sodium calciumedetate", "sodium calcium edetate"),
    ("sodium cromoglycate", "sodium cromoglicate"),
    ("sodium ironedetate", "sodium feredetate"),
    ("sodium picosulphate", "sodium picosulfate"),
    ("sorbitan monostearate", "sorbitan stearate"),
    ("stibocaptate", "sodium stibocaptate"),
    ("stilboestrol", "diethylstilbestrol"),
    ("sulphacetamide", "sulfacetamide"),
    ("sulphadiazine", "sulfadiazine"),
    ("sulphamethoxazole", "sulfamethoxazole"),
    ("sulphapyridine", "sulfapyridine"),
    ("sulphasalazine", "sulfasalazine"),
    ("sulphathiazole", "sulfathiazole"),
    ("sulphinpyrazone", "sulfinpyrazone"),
    ("tetracosactrin", "tetracosactide"),
    ("thiabendazole", "tiabendazole"),
    ("thioguanine", "tioguanine"),
    ("thiopentone", "thiopental"),
    ("thymoxamine", "moxisylyte"),
    ("thyroxine sodium", "levothyroxine sodium"),
    ("tribavirin", "ribavirin"),
    ("trimeprazine", "alimemazine"),
    ("urofollitrophin", "urofollitropin"),
]

# A hyphen between two doses becomes a slash; applied twice to cover chains.
DOSE_SEPARATOR_PATTERN = r"([0-9]+\s*([A-Za-z0-9_]|%)+)\s*-+\s*([0-9]+\s*\.*([A-Za-z0-9_]|%)+)"
DOSE_SEPARATOR_REPLACEMENT = "$1/$3"

# Unit spellings: (pattern, replacement), in order.
UNIT_RULES: list[tuple[str, str]] = [
    (r"units/1ml", "unit/ml"),
    (r"mcg/ml", "microgram/ml"),
    (r"mcg/hr", "microgram/hour"),
    (r"mcg", "microgram"),
    (r"1000\s*ml", "1litre"),
    (r"1,000\s*ml", "1litre"),
    (r"2000\s*ml", "2litre"),
    (r"2,000\s*ml", "2litre"),
]

# Descriptions known to be unmappable: any match rejects the description.
BLOCK_PATTERNS: list[str] = [
    r"freetext medication",
    r"\+ neat",
    r"water .*\+",
    r"\w*\s*macrogol\s*(\d+)?\s?(?:with|and|\+)(?:\s\w+)*\s*electrolytes?\s*\w*",
    r"\brequired\b",
    r"\bnot to be supplied\b",
]
# A description starting with "vitamin" is blocked unless it names a dose,
# an oil or a compound after the vitamin's letter.
VITAMIN_START_PATTERN = r"^[Vv]itamin"
VITAMIN_SPECIFIC_PATTERN = r"[Vv]itamin\s[A-Za-z]+\d*\s*((\s\d+\w+)|(oil)|(compound))"
BLOCK_REASON = "user_curated_list"

# Pairs that look alike but must never be linked: (pattern, pattern). A
# description-concept pair is dropped when its sides match opposite patterns.
CONFUSABLE_PAIRS: list[tuple[str, str]] = [
    (r"[\s]ag\s|[\s]ag$", r"[\s]ag\+\s|[\s]ag\+$"),
    (r"hepatitis b\b", r"hepatitis a\b|hep a\b"),
    (r"hep b\b", r"hepatitis a\b|hep a\b"),
    (r"opium", r"optium"),
    (r"immediate release", r"modified-release|gastro resistant"),
    (r"\sdispersible", r"\sorodispersible"),
    (r"[\s]one\s|[\s]one$", r"[\s]one\+\s|[\s]one\+$"),
    (r"cream", r"ointment"),
    (r"caplet", r"chewable tablet"),
    (r"cream", r"foam"),
    (r"[\s|^]adhesive ", r"\bnon-adhesive"),
    (r"vial", r"ampoule"),
]

# Qualifiers that must be said on both sides or on neither. Written in their
# normalised spelling; "dispersible" must be a whole word.
QUALIFIER_PATTERNS: list[str] = [
    r"sugar free",
    r"gastro resistant",
    r"cfc-free",
    r"orodispersible",
    r"preservative free",
    r"chewable",
    r"\bdispersible\b",
    r"electrolyte",
]

# Previous names that now point at the wrong concept; never matched on.
RETIRED_NAMES: list[str] = [
    "codeine phosphate",
    "citric acid monohydrate",
    "methadone hydrochloride",
    "peppermint oil",
    "balneum",
    "cosopt",
]

# Flavour words: never an ingredient.
FLAVOURS: list[str] = ["blackcurrant", "orange", "peppermint", "raspberry", "syrup", "honey"]

# Words that are not ingredients, beyond the form and unit word lists.
EXTRA_STOP_WORDS: list[str] = [
    "and", "daily", "dose", "dry", "extra", "flavour", "for", "formula", "free", "generic",
    "in", "inhaler", "injection", "kwikpen", "lemon", "max", "mint", "normal", "original",
    "patient", "pen", "penfill", "plus", "pre-filled", "release", "solution", "strength",
    "strong", "weight", "with",
    "actuated", "add", "adult", "advance", "breath", "cart", "cfc", "chewable", "comment",
    "dosealation", "effervescent", "fluid", "infant", "injectable", "jelly", "level",
    "lubricating", "modified", "non-adhesive", "only", "per", "pre-dose", "ribbon", "scalp",
    "shower", "sugar", "suppositories", "tube", "testing",
]

# Carriers: usually what a drug is given in, not the drug.
DILUENTS: list[str] = ["sodium chloride", "glucose", "phosphate"]

# Marks a typed form that carries no information.
FORM_PLACEHOLDER = "other (add comment)"

# Strength and unit pair: a non-letter, a number, an optional space, a unit.
STRENGTH_PAIR_PATTERN = r"(([^a-zA-Z][0-9]?\.?[0-9]+)+)\s?([a-zA-Z]*/?\.?[a-zA-Z]*-?%?\.?)"
# Numbers compared by the number check.
NUMBER_PATTERN = r"\.?[0-9][0-9.]*"

# Review scores that overturn a match.
REJECTING_REVIEW_SCORES = (3, 4)
REVIEW_REASON = "mapping to an incorrect medication"

# Parsed strength slots, in the vocabulary's order.
STRENGTH_SLOTS: list[str] = [
    "SVN", "SVU", "SVN2", "SVU2", "SVD", "SDU", "SVN_2", "SVU_2", "SVD_2", "SDU_2", "SVN_3", "SVU_3",
]
MOIETY_SLOTS: list[str] = ["MOIETY", "MOIETY_2", "MOIETY_3", "MOIETY_4", "MOIETY_5"]

# Acceptance thresholds of the fuzzy stages.
THRESHOLDS = {
    "diluent": 98,
    "free_from": 95,
    "linked_root": 95,
    "linked": 70,
    "full_vocabulary": 91,
    "ingredient": 90,
}

_WORD = "A-Za-z0-9_"
ASCII_BOUNDARY = f"(?:(?<=[{_WORD}])(?![{_WORD}])|(?<![{_WORD}])(?=[{_WORD}]))"


def ascii_word_boundaries(pattern: str) -> str:
    """Rewrite ``\\b`` as an ASCII word boundary, whatever the JVM's default."""
    out, i = [], 0
    while i < len(pattern):
        if pattern[i] == "\\" and i + 1 < len(pattern):
            pair = pattern[i:i + 2]
            out.append(ASCII_BOUNDARY if pair == r"\b" else pair)
            i += 2
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)
