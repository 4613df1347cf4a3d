"""Templates for common licence notices."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)

# Words that are optional in a licence name.
FILLERS = frozenset({"the", "version", "software", "is", "are"})
SYNONYMS = {
    "licence": "license",
    "v": "version",
    **dict.fromkeys(
        ("licenced", "released", "distributed", "published", "provided", "available"),
        "licensed",
    ),
}


@dataclass(frozen=True)
class Template:
    """One notice variant for a ``license``, named by its SPDX identifier where available.

    ``name`` is the substring of a short ``text`` that identifies the licence. If empty, the full text is used.
    """

    license: str
    category: str
    text: str
    name: str = ""


def _make_templates(license: str, category: str, *texts: str) -> list[Template]:
    """Build one template per text. Optional square brackets mark the licence name."""
    return [
        Template(
            license,
            category,
            text.replace("[", "").replace("]", ""),
            text.partition("[")[2].partition("]")[0],
        )
        for text in texts
    ]


# Short notices and the opening text of standard licence headers.
TEMPLATES = (
    *_make_templates(
        "MIT",
        "permissive",
        "Released under the [MIT License]",
        "Licensed under the [MIT License]",
        "Distributed under the [MIT License]",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    *_make_templates(
        "Apache-2.0",
        "permissive",
        "Licensed under the [Apache License, Version 2.0]",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License",
    ),
    *_make_templates(
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    *_make_templates(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    *_make_templates(
        "GPL-2.0",
        "copyleft",
        "Licensed under the [GNU General Public License, version 2]",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
    ),
    *_make_templates(
        "GPL-3.0",
        "copyleft",
        "Licensed under the [GNU General Public License, version 3]",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
    ),
    *_make_templates(
        "LGPL",
        "copyleft",
        "Licensed under the [GNU Lesser General Public License]",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
    ),
    *_make_templates(
        "AGPL-3.0",
        "copyleft",
        "Licensed under the [GNU Affero General Public License]",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
    ),
    *_make_templates(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    ),
    *_make_templates(
        "CC-BY-4.0",
        "permissive",
        "Licensed under [CC BY 4.0]",
        "[Creative Commons Attribution 4.0] International License",
    ),
    *_make_templates(
        "CC-BY-SA-4.0",
        "copyleft",
        "Licensed under [CC BY-SA 4.0]",
        "[Creative Commons Attribution-ShareAlike 4.0] International License",
    ),
    *_make_templates(
        "CC-BY-NC-4.0",
        "non-commercial",
        "Licensed under [CC BY-NC 4.0]",
        "[Creative Commons Attribution-NonCommercial 4.0] International License",
    ),
    *_make_templates(
        "CC-BY-NC-SA-4.0",
        "non-commercial",
        "Licensed under [CC BY-NC-SA 4.0]",
        "[Creative Commons Attribution-NonCommercial-ShareAlike 4.0] International License",
    ),
    *_make_templates("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    *_make_templates(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the [public domain]",
    ),
    *_make_templates("All-Rights-Reserved", "proprietary", "All rights reserved"),
)
