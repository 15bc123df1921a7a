"""Templates for the standard texts and one-line notices of common licenses, labelled by SPDX identifier."""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
_NOTICE_PREFIXES = ("under", "under the", "under the terms of the")


@dataclass(frozen=True)
class Template:
    """A license text to match. All words in ``required`` must align, as they distinguish it from similar licenses."""

    license: str
    category: str
    text: str
    required: str = ""


def _notice_templates(license_id: str, category: str, *names: str) -> list[Template]:
    """Build templates for the clause that names a license after "licensed", "released", "distributed", etc."""
    return [
        Template(license_id, category, f"{prefix} {name}", name)
        for name in names
        for prefix in _NOTICE_PREFIXES
    ]


def _gnu_templates(short_name: str, name: str, version: str) -> list[Template]:
    license_id = f"{short_name}-{float(version)}"
    header = (
        f"is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation; either version {version} of the License, or (at your option) any later "
        "version."
    )
    names = [
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"{short_name}v{version}",
        license_id,
    ]
    return [
        Template(license_id, "copyleft", header, f"{name} {version}"),
        *_notice_templates(license_id, "copyleft", *names),
    ]


def _creative_commons_templates(code: str, terms: str, category: str) -> list[Template]:
    return [
        notice
        for version in ("3.0", "4.0")
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for notice in _notice_templates(
            f"CC-{code}-{version}", category, f"{name} {version}"
        )
    ]


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_TEXT_TEMPLATES = (
    Template("MIT", "permissive", _MIT),
    *_notice_templates("MIT", "permissive", "MIT License"),
    Template("Apache-2.0", "permissive", _APACHE, "Apache 2"),
    *_notice_templates(
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ),
    Template("BSD-2-Clause", "permissive", _BSD),
    *_notice_templates("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    Template("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    *_notice_templates("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    Template("ISC", "permissive", _ISC),
    *_notice_templates("ISC", "permissive", "ISC License"),
    Template("MPL-2.0", "copyleft", _MOZILLA, "Mozilla 2"),
    *_notice_templates("MPL-2.0", "copyleft", "Mozilla Public License 2.0"),
    *_gnu_templates("GPL", "General Public License", "2"),
    *_gnu_templates("GPL", "General Public License", "3"),
    *_gnu_templates("LGPL", "Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL", "Lesser General Public License", "3"),
    *_gnu_templates("AGPL", "Affero General Public License", "3"),
    *_creative_commons_templates("BY", "Attribution", "permissive"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives", "restricted"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial", "restricted"),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    *_notice_templates("CC0-1.0", "public-domain", "CC0"),
    Template("Unlicense", "public-domain", _UNLICENSE, "unencumbered"),
)
_SPDX_TEMPLATES = tuple(
    Template(
        license_id,
        category,
        f"SPDX-License-Identifier: {license_id}",
        f"SPDX {license_id}",
    )
    for license_id, category in dict.fromkeys(
        (template.license, template.category) for template in _TEXT_TEMPLATES
    )
)

RIGHTS_RESERVED = Template("all-rights-reserved", "proprietary", "All rights reserved.")
TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TEMPLATES, RIGHTS_RESERVED)
