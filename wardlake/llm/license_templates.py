"""Default notice templates for the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice variant. A match must contain all ``key_words``, which distinguish it from similar licenses."""

    license: str
    text: str
    key_words: str = ""


# Standard notice texts, as prescribed by the licenses themselves.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# SPDX id, name and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Abbreviation and name of each Creative Commons license.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _build_grant_templates(
    license_id: str, name: str, keywords: str
) -> list[LicenseTemplate]:
    """Build templates for common one-line license grants, such as "Licensed under ..."."""
    prefixes = "Licensed", "Released", "Distributed", "This work is licensed"
    return [
        LicenseTemplate(license_id, f"{prefix} under {name}", keywords)
        for prefix in prefixes
    ]


def _build_standard_templates() -> tuple[LicenseTemplate, ...]:
    templates = [
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("BSD-2-Clause", _BSD),
        LicenseTemplate("BSD-3-Clause", f"{_BSD} {_NO_ENDORSEMENT_CLAUSE}", "endorse"),
        LicenseTemplate("Apache-2.0", _APACHE, "Apache 2.0"),
        LicenseTemplate("MPL-2.0", _MPL, "Mozilla 2.0"),
        LicenseTemplate(
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        *_build_grant_templates("MIT", "the MIT License", "MIT"),
        *_build_grant_templates(
            "Apache-2.0", "the Apache License, Version 2.0", "Apache 2.0"
        ),
        *_build_grant_templates("CC0-1.0", "CC0 1.0", "CC0"),
    ]
    for license_id, name, version in _GNU_LICENSES:
        keywords = f"{name} {version}"
        templates.append(
            LicenseTemplate(
                license_id, _GNU.format(name=name, version=version), keywords
            )
        )
        templates += _build_grant_templates(
            license_id, f"the GNU {name}, version {version}", keywords
        )
    for abbrev, name in _CREATIVE_COMMONS:
        templates += _build_grant_templates(
            f"CC-{abbrev}-4.0", f"CC {abbrev} 4.0", f"CC {abbrev} 4.0"
        )
        templates += _build_grant_templates(
            f"CC-{abbrev}-4.0",
            f"a Creative Commons {name} 4.0 International License",
            f"{name} 4.0",
        )
    license_ids = dict.fromkeys(template.license for template in templates)
    spdx_tags = [
        LicenseTemplate(
            license_id, f"SPDX-License-Identifier: {license_id}", license_id
        )
        for license_id in license_ids
    ]
    return (
        *templates,
        *spdx_tags,
        LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    )


STANDARD_TEMPLATES = _build_standard_templates()
