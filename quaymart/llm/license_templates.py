"""Templates for common license names and their official standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a license. A span gets `label` if its word-level edit similarity reaches `min_similarity`."""

    label: str
    text: str
    min_similarity: float = 0.8


def phrase_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, min_similarity=1.0)


BASE_PHRASES = (
    phrase_template("mit", "MIT License"),
    phrase_template("apache", "Apache License"),
    phrase_template("gpl", "General Public License"),
)

LICENSE_NAMES = (
    phrase_template("agpl", "Affero General Public License"),
    phrase_template("apache-2.0", "Apache License, Version 2.0"),
    phrase_template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    phrase_template("bsd", "BSD License"),
    phrase_template("cc-by", "CC BY 4.0"),
    phrase_template("cc-by", "Creative Commons Attribution 4.0"),
    phrase_template("cc-by-nc", "CC BY-NC"),
    phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase_template("cc-by-nd", "CC BY-ND"),
    phrase_template("cc-by-sa", "CC BY-SA"),
    phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase_template("cc0", "CC0 1.0"),
    phrase_template("gpl-2.0", "GNU General Public License, version 2"),
    phrase_template("gpl-3.0", "GNU General Public License, version 3"),
    phrase_template("lgpl", "Lesser General Public License"),
    phrase_template("mit", "SPDX-License-Identifier: MIT"),
    phrase_template("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

NOTICES = (
    LicenseTemplate("agpl", _GNU_NOTICE.format("Affero General Public License", 3)),
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate("bsd-2-clause", _BSD_NOTICE),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_NOTICE} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate("gpl-2.0", _GNU_NOTICE.format("General Public License", 2)),
    LicenseTemplate("gpl-3.0", _GNU_NOTICE.format("General Public License", 3)),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("Lesser General Public License", 3)),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *NOTICES)
