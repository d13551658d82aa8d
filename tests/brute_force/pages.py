"""Extract links and tables from a page using the standard library's HTML parser."""

import functools
from html.parser import HTMLParser


class Page(HTMLParser):
    """Collect a page's ``links`` and the cell text of each row in its first ``thead`` and ``tbody``."""

    def __init__(self, html):
        super().__init__()
        self.links, self.sections = [], {}
        self._rows, self._in_cell = None, False
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.links.append(dict(attrs)["href"] or "")
        elif tag in ("thead", "tbody") and tag not in self.sections:
            self._rows = self.sections[tag] = []
        elif self._rows is not None and tag == "tr":
            self._rows.append([])
        elif self._rows and (
            tag == "th" or tag == "td" and self._rows is self.sections.get("tbody")
        ):
            self._rows[-1].append("")
            self._in_cell = True

    def handle_endtag(self, tag):
        if tag in ("thead", "tbody"):
            self._rows = None
        self._in_cell &= tag not in ("td", "th")

    def handle_data(self, data):
        if self._in_cell and not self.cdata_elem:
            self._rows[-1][-1] += data

    @property
    def records(self):
        headers = [header for row in self.sections.get("thead", []) for header in row]
        return [dict(zip(headers, cells)) for cells in self.sections.get("tbody", [])]


parsed = functools.cache(Page)
