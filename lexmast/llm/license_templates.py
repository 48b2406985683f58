"""Default notice templates for license detection, using each license's recommended wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One notice text for a ``license``. Licenses in the same ``family`` have similar wording."""

    license: str
    family: str
    text: str


def _gnu_templates(license_id: str, title: str, version: str) -> list[LicenseTemplate]:
    notices = [
        f"This work is licensed under the GNU {title}, version {version}.",
        f"you can redistribute it and/or modify it under the terms of the GNU {title} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
    ]
    return [LicenseTemplate(license_id, "GNU", text) for text in notices]


def _creative_commons_templates(code: str, title: str) -> list[LicenseTemplate]:
    notices = [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {title} 4.0 International License.",
    ]
    return [
        LicenseTemplate(f"CC-{code}-4.0", "Creative Commons", text) for text in notices
    ]


TEMPLATES = [
    LicenseTemplate("MIT", "MIT", "Released under the MIT License."),
    LicenseTemplate("MIT", "MIT", "Licensed under the MIT License."),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_gnu_templates("GPL-2.0", "General Public License", "2"),
    *_gnu_templates("GPL-3.0", "General Public License", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General Public License", "3"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    LicenseTemplate("All-Rights-Reserved", "Proprietary", "All rights reserved."),
]
