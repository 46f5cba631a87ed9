"""License notice templates used by the license scanner."""

from __future__ import annotations

import re
from dataclasses import dataclass

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A license notice and its label. Key phrases, marked with [brackets], must match exactly."""

    label: str
    text: str

    @property
    def words(self) -> list[tuple[str, bool]]:
        """The lowercased words, each paired with whether it belongs to a key phrase."""
        parts = re.split(r"[\[\]]", self.text.encode().lower().decode())
        return [
            (word, part_idx % 2 == 1)
            for part_idx, part in enumerate(parts)
            for word in re.findall(WORD, part)
        ]


# Short phrases that indicate a license family or the absence of a license.
BASE_PHRASES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# Standard notices and opening sentences of widely used public licenses.
NOTICES = (
    Template("agpl", "GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("cc-by", "[Creative Commons Attribution]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0]"),
    Template("gpl-2.0", "the GNU [General Public License, version 2]"),
    Template(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either "
        "[version 2] of the License",
    ),
    Template("gpl-3.0", "the GNU [General Public License, version 3]"),
    Template(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either "
        "[version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "GNU [Lesser General Public License]"),
    Template("mit", "Released under the [MIT License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
