"""Text templates for common licenses and license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text that identifies a ``license``.

    ``key_words`` disambiguate related licenses that share the same text, by name, variant or version. A match must
    contain all of them. They are empty when the text is unique to one license.
    """

    license: str
    key_words: str
    text: str


def _build_gnu_templates(
    license_id: str, name: str, version: str
) -> list[LicenseTemplate]:
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version."
    )
    notice = f"under the GNU {name} License, version {version}"
    variant = name.removesuffix("General Public")
    return [
        LicenseTemplate(license_id, f"{variant} {version}", text)
        for text in (header, notice)
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{code}-4.0", f"CC {code} 4.0", f"under CC {code} 4.0"),
        LicenseTemplate(
            f"CC-{code}-4.0",
            f"{name} 4.0",
            f"Creative Commons {name} 4.0 International License",
        ),
    ]


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Grant clauses, standard headers and short notices of public licenses, labelled by SPDX identifier.
TEMPLATES = (
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache 2.0", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache 2.0", "Apache License, Version 2.0, January 2004"
    ),
    LicenseTemplate(
        "Apache-2.0",
        "Apache 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("BSD-2-Clause", "", _BSD_TERMS),
    LicenseTemplate(
        "BSD-3-Clause",
        "",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "Unlicense",
        "",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_gnu_templates("GPL-2.0", "General Public", "2"),
    *_build_gnu_templates("GPL-3.0", "General Public", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General Public", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General Public", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General Public", "3"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "", "All rights reserved."),
)
