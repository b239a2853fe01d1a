"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# Short phrases that refer to a license by name.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license", exact=True),
    LicenseTemplate("apache-2", "apache license version 2", exact=True),
    LicenseTemplate("cc-by-nc", "cc by nc", exact=True),
)
ADDITIONAL_PHRASES = (
    LicenseTemplate("all-rights-reserved", "all rights reserved", exact=True),
    LicenseTemplate("cc-by-nd", "cc by nd", exact=True),
    LicenseTemplate("cc-by-sa", "cc by sa", exact=True),
    LicenseTemplate("cc0", "cc0 1.0 universal", exact=True),
    LicenseTemplate("agpl", "gnu affero general public license", exact=True),
    LicenseTemplate("gpl", "gnu general public license", exact=True),
    LicenseTemplate("lgpl", "gnu lesser general public license", exact=True),
)

# The opening sentences of standard notices, which are often quoted with small changes.
NOTICES = (
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

DEFAULT_TEMPLATES = BASE_PHRASES + ADDITIONAL_PHRASES + NOTICES
