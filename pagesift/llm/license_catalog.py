"""Catalog of known licenses, with their notice phrases and restrictiveness scores."""

from typing import NamedTuple

# Scores from least to most restrictive. Unrecognized licenses are treated as nearly proprietary.
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.1
ATTRIBUTION = 0.2
WEAK_COPYLEFT = 0.4
SHARE_ALIKE = 0.5
COPYLEFT = 0.6
NETWORK_COPYLEFT = 0.7
LIMITED_USE = 0.8
UNKNOWN = 0.9
PROPRIETARY = 1.0


class License(NamedTuple):
    """A license family, labeled by the lowercase common prefix of its SPDX identifiers."""

    score: float
    phrases: tuple[str, ...] = ()


# Maps each label to its score and notice phrases, written as lowercase words.
LICENSES = {
    "0bsd": License(PUBLIC_DOMAIN, ("zero clause bsd",)),
    "agpl": License(
        NETWORK_COPYLEFT, ("affero general public license", "gnu agpl", "agplv3")
    ),
    "all-rights-reserved": License(
        PROPRIETARY,
        ("all rights reserved", "alle rechte vorbehalten", "tous droits réservés"),
    ),
    "apache": License(
        PERMISSIVE, ("apache license", "apache licence", "apache software license")
    ),
    "artistic": License(WEAK_COPYLEFT, ("artistic license 1", "artistic license 2")),
    "bsd": License(
        PERMISSIVE,
        (
            "bsd license",
            "bsd 2 clause",
            "bsd 3 clause",
            "use in source and binary forms",
        ),
    ),
    "bsl": License(PERMISSIVE, ("boost software license",)),
    "busl": License(LIMITED_USE, ("business source license",)),
    "cc-by": License(ATTRIBUTION, ("cc by", "creative commons attribution")),
    "cc-by-nc": License(
        LIMITED_USE,
        ("cc by nc", "attribution noncommercial", "attribution non commercial"),
    ),
    "cc-by-nd": License(
        LIMITED_USE, ("cc by nd", "attribution noderivatives", "attribution noderivs")
    ),
    "cc-by-sa": License(
        SHARE_ALIKE, ("cc by sa", "attribution sharealike", "attribution share alike")
    ),
    "cc0": License(PUBLIC_DOMAIN, ("cc0 1 0", "creative commons zero")),
    "cddl": License(WEAK_COPYLEFT, ("common development and distribution license",)),
    "epl": License(WEAK_COPYLEFT, ("eclipse public license",)),
    "eupl": License(
        COPYLEFT, ("european union public licence", "european union public license")
    ),
    "gfdl": License(SHARE_ALIKE, ("gnu free documentation license",)),
    "gpl": License(
        COPYLEFT,
        (
            "gnu general public license",
            "gnu general public licence",
            "gnu gpl",
            "gplv2",
            "gplv3",
        ),
    ),
    "isc": License(PERMISSIVE, ("isc license",)),
    "lgpl": License(
        WEAK_COPYLEFT,
        ("lesser general public license", "library general public license", "gnu lgpl"),
    ),
    "mit": License(
        PERMISSIVE,
        ("mit license", "mit licence", "permission is hereby granted free of charge"),
    ),
    "mpl": License(WEAK_COPYLEFT, ("mozilla public license",)),
    "sspl": License(LIMITED_USE, ("server side public license",)),
    "unlicense": License(
        PUBLIC_DOMAIN,
        ("free and unencumbered software released into the public domain",),
    ),
    "zlib": License(PERMISSIVE, ("zlib license",)),
}

# This notice also appears in many open-source license headers, so it is scored only if no other license is found.
ALL_RIGHTS_RESERVED_LABEL = "all-rights-reserved"
# Label for identifiers missing from the catalog and for SPDX tags that cannot be parsed.
UNKNOWN_LABEL = "unknown"

# Prefixes of the SPDX exceptions that permit linking and therefore weaken a copyleft license.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)
