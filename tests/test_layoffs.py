"""Layoff notices from hand-made pages (made up for the test) and the recent-notice rollup."""

import datetime as dt

from sponsorscope.plans import insights
from sponsorscope.sources.layoffs import extract_layoff_notices

NAV = "<table class='nav'><tr><th>Section</th><th>Link</th></tr><tr><td>Home</td><td>/</td></tr></table>"
VA_PAGE = (
    "<html><body>" + NAV
    + "<table><tr><th> Employer </th><th>Notice Received</th><th>Effective</th><th>Employees</th><th>City</th></tr>"
    "<tr><td> Acme &amp; Sons LLC </td><td> March 18, 2026 </td><td>4/18/2026</td><td> 1,250 </td><td> Dorvale </td></tr>"
    "<tr><td>Beta Labs Inc.</td><td>04/15/26</td></tr>"
    "<tr></tr>"
    "<tr><td>Gamma Co</td><td>TBD</td><td>Jul 04, 2026</td><td>approx. 85</td><td></td></tr>"
    "</table></body></html>"
)
NY_PAGE = (
    "<table><tr><th>Company Name</th><th>Notice Date</th><th>Effective Date</th><th>Number Affected</th>"
    "<th>County</th></tr><tr><td>Delta Corp</td><td>2025-06-02</td><td>2025-08-01</td><td> </td><td>Kings</td></tr></table>"
)
CA_PAGE = "<table><tr><th>Employer</th></tr><tr><td>Ignored Inc</td></tr></table>"
EMPTY_PAGE = "<html><body><p>No notices this week.</p></body></html>"


def test_extraction(spark):
    pages = spark.createDataFrame(
        [(1, "VA", "u1", VA_PAGE), (2, "NY", "u2", NY_PAGE), (3, "CA", "u3", CA_PAGE), (4, "MA", "u4", EMPTY_PAGE)],
        "page_id long, state string, url string, html string",
    )
    got = sorted(tuple(r) for r in extract_layoff_notices(pages).collect())
    assert got == [
        (1, "VA", "Acme & Sons LLC", dt.date(2026, 3, 18), dt.date(2026, 4, 18), 1250, "Dorvale", "ACME AND SONS"),
        (1, "VA", "Beta Labs Inc.", dt.date(2026, 4, 15), None, None, None, "BETA LABS"),
        (1, "VA", "Gamma Co", None, dt.date(2026, 7, 4), 85, "", "GAMMA"),
        (2, "NY", "Delta Corp", dt.date(2025, 6, 2), dt.date(2025, 8, 1), None, "Kings", "DELTA"),
    ]


def test_recent_layoffs(spark):
    rows = [
        ("VA", "ACME", dt.date(2026, 3, 18), None, 100, "X"),
        ("VA", "ACME", dt.date(2026, 3, 18), None, 100, "X"),  # the same notice twice counts once
        ("NY", "ACME", dt.date(2025, 6, 1), None, 5, "Y"),  # on the window's open boundary: not recent
        ("NY", "ACME", dt.date(2025, 6, 2), None, None, "Y"),
        ("NY", "BETA", None, None, 9, "Z"),
        ("NY", "", dt.date(2026, 1, 1), None, 9, "Z"),
        ("NY", "GAMMA", dt.date(2026, 6, 2), None, 9, "Z"),
    ]
    notices = spark.createDataFrame(
        rows, "state string, employer_norm string, notice_date date, effective_date date, positions_affected long, location string"
    )
    got = [tuple(r) for r in insights.recent_layoffs(notices, dt.date(2026, 6, 1)).collect()]
    assert got == [("ACME", 2, 100, dt.date(2026, 3, 18))]
