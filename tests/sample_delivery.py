"""A small synthetic export and company list with known expected results and deliberate data quality issues."""

EXPORT = """\
"id→Study Title→Acronym→Status→Conditions→Interventions→Sponsor→Collaborators→Enrollment→Funder Type→Type→Study Design→Start→Completion",,,,
"T01→One→ONE→COMPLETED→Asthma|Obesity→Drug→North University→→10→OTHER→INTERVENTIONAL→Parallel→2021-01-01→2023-01-15",,,,
"T02→Two→NaN→COMPLETED→Asthma→Drug→North University→→20→OTHER→INTERVENTIONAL→Parallel→2021-02→2023-01",,,
"T03→Three→→COMPLETED→Obesity|Stroke|Asthma→→Acme Pharma→→30→INDUSTRY→OBSERVATIONAL→Cohort→2020-03-01→2023-04-30",,
"T04→Four,, revised→→TERMINATED→Diabetes, Type 2→Drug→Beta Labs, Inc.→→40→INDUSTRY→INTERVENTIONAL→Parallel→2022-01-01→2023-02-01"
"T05→Five→→TERMINATED→→→City Hospital→→50→OTHER→OBSERVATIONAL→Cohort→2022-05→2023-12",
"id→Study Title→Acronym→Status→Conditions→Interventions→Sponsor→Collaborators→Enrollment→Funder Type→Type→Study Design→Start→Completion",,,,
"T06→Six→→COMPLETED→Stroke||Stroke→Drug→City Hospital→→→OTHER→EXPANDED_ACCESS→→2019-06-01→2022-12-31",,,,
"T07→Seven→→RECRUITING→Obesity→Drug→acme pharma→→70→INDUSTRY→INTERVENTIONAL→Parallel→2022-07-01→2023-06-01",,,,
"T08→Eight→→COMPLETED→Pain→→North University→→→→→→→",,,,
"T01→One→ONE→COMPLETED→Asthma|Obesity→Drug→North University→→10→OTHER→INTERVENTIONAL→Parallel→2021-01-01→2023-01-15",,,,
"T09→Nine→→WITHDRAWN→Pain→→City Hospital",,,,
""".replace("→", "\t")

HEADER = EXPORT.splitlines()[0]
LONG_LINE = '"T10' + "\tx" * 14 + '",,'

COMPANIES = """\
Company,Parent_Company,Year,Note"x
Acme Unit One,Acme Pharma,2020,a
"Acme Unit Two, LLC",Acme Pharma,2021,b
Beta Unit,"Beta Labs, Inc.",2019,c
Orphan Unit,,2018,d
"""
