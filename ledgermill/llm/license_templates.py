"""License notice templates used by the license scanner."""

import re
from dataclasses import dataclass

# Matches a word in ASCII-lowercased text: a run of digits, a to z, and non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A lowercase license notice with its required key phrases in square brackets.

    ``confidence`` is the score assigned when the full notice matches.
    """

    label: str
    notice: str
    confidence: float = 1.0

    def __post_init__(self) -> None:
        if (
            not self.key_phrases
            or not all(self.key_phrases)
            or re.search("[A-Z]", self.notice)
        ):
            raise ValueError(
                f"the notice of {self.label} must be in lower case and have a [key phrase]"
            )

    @property
    def words(self) -> list[str]:
        """The words of the notice, in order."""
        return re.findall(LICENSE_WORD, self.notice)

    @property
    def key_phrases(self) -> list[range]:
        """The index range of each key phrase in `words`."""

        def count_words_before(char_offset: int) -> int:
            return len(re.findall(LICENSE_WORD, self.notice[:char_offset]))

        return [
            range(*map(count_words_before, phrase.span()))
            for phrase in re.finditer(r"\[.*?\]", self.notice)
        ]


# Names of the most common license families. A document may mention one without being licensed under it.
FAMILY_NAMES = (
    Template("mit", "[mit license]", 0.6),
    Template("apache", "[apache license]", 0.6),
    Template("gpl", "[general public license]", 0.6),
)

# The standard notice wording used to apply each license.
NOTICES = (
    Template("agpl", "under the terms of the [gnu affero general public license]"),
    Template("apache-2.0", "licensed under the [apache license], version [2.0]"),
    Template("apache-2.0", "[spdx-license-identifier: apache-2.0]"),
    Template("boost", "distributed under the [boost software license]"),
    Template(
        "bsd",
        "[redistribution and use] in [source and binary forms], with or without modification",
    ),
    Template("bsd", "[spdx-license-identifier: bsd]"),
    Template("cc-by", "licensed under [cc by 4.0]"),
    Template(
        "cc-by", "under a [creative commons attribution 4.0] international license"
    ),
    Template("cc-by-nc", "under [cc by-nc]"),
    Template("cc-by-nc", "under a [creative commons attribution-noncommercial]"),
    Template("cc-by-nd", "under [cc by-nd]"),
    Template("cc-by-nd", "under a [creative commons attribution-noderivatives]"),
    Template("cc-by-sa", "under [cc by-sa]"),
    Template("cc-by-sa", "under a [creative commons attribution-sharealike]"),
    Template("cc0", "under [cc0 1.0] universal"),
    Template("epl", "under the terms of the [eclipse public license]"),
    Template("gpl-2.0", "under the [gnu general public license], [version 2]"),
    Template(
        "gpl-2.0",
        "[gnu general public license] as published by the free software foundation, either [version 2]",
    ),
    Template("gpl-2.0", "[spdx-license-identifier: gpl-2.0]"),
    Template("gpl-3.0", "under the [gnu general public license], [version 3]"),
    Template(
        "gpl-3.0",
        "[gnu general public license] as published by the free software foundation, either [version 3]",
    ),
    Template("gpl-3.0", "[spdx-license-identifier: gpl-3.0]"),
    Template(
        "isc",
        "[permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]",
    ),
    Template("lgpl", "under the terms of the [gnu lesser general public license]"),
    Template("mit", "released [under the mit license]"),
    Template(
        "mit",
        "[permission is hereby granted, free of charge], to any person obtaining a copy",
    ),
    Template("mit", "[spdx-license-identifier: mit]"),
    Template("mpl", "the terms of the [mozilla public license]"),
    Template("proprietary", "[all rights reserved]", 0.4),
    Template(
        "unlicense",
        "this is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *NOTICES)
