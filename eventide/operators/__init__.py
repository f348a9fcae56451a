"""DataFrame operators: windows, rankings, joins, patterns, lateness, keyed scans."""
