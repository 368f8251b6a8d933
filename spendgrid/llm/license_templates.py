"""Default license notice templates used by the license scanner."""

import re
from dataclasses import dataclass

from spendgrid.llm.expressions import NORMALIZED_WORD_PATTERN


@dataclass(frozen=True)
class Template:
    """The standard wording of a license notice. Phrases in square brackets are required."""

    label: str
    wording: str

    def __post_init__(self) -> None:
        if not self.key_phrases:
            raise ValueError(f"a template of {self.label} has no [key phrase]")

    @property
    def words(self) -> list[str]:
        """The wording, tokenized the same way as documents."""
        return _tokenize(self.wording)

    @property
    def key_phrases(self) -> dict[int, list[str]]:
        """The words of each required phrase, keyed by the position of its first word."""
        return {
            len(_tokenize(self.wording[: phrase.start()])): _tokenize(phrase[0])
            for phrase in re.finditer(r"\[[^]]*]", self.wording)
            if _tokenize(phrase[0])
        }


def _tokenize(text: str) -> list[str]:
    return re.findall(NORMALIZED_WORD_PATTERN, text.encode().lower().decode())


# Phrases that identify a license regardless of context.
BASE_PHRASES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# The opening words of each license's recommended notice, plus SPDX tags.
NOTICES = (
    Template(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] as published by the Free "
        "Software Foundation, either [version 3] of the License",
    ),
    Template(
        "agpl-3", "licensed under the [GNU Affero General Public License], [version 3]"
    ),
    Template("agpl-3", "[SPDX-License-Identifier: AGPL-3.0]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by", "[CC BY 4.0]"),
    Template(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    Template(
        "cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives]"
    ),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template("gpl-2", "licensed under the [GNU General Public License], [version 2]"),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template("gpl-3", "licensed under the [GNU General Public License], [version 3]"),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("lgpl", "[SPDX-License-Identifier: LGPL]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and [associated documentation files]",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template("mpl-2", "[SPDX-License-Identifier: MPL-2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
