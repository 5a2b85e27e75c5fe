"""A plain-Python model of the crawl state, applied one batch or report at a time.

It follows the documented semantics step by step, in the order a relational
store would run them, and serves as the brute-force answer the Spark operators
are compared with. It is only meant for small tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Dict, List, Optional, Set, Tuple

MAX_LEN = 2048
INT_RE = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def redirect_int(text):
    if text is None:
        return None
    m = INT_RE.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def reason(rec, links_not_array=False) -> Optional[str]:
    def long(v):
        return v is not None and len(v) > MAX_LEN
    if rec.get("url") is None:
        return "missing_url"
    if rec.get("content") is None:
        return "missing_content"
    for f in ("url", "old_url", "canonical_url", "icon"):
        if long(rec.get(f)):
            return f + "_too_long"
    if links_not_array:
        return "links_not_array"
    links = rec.get("links") or []
    if any(x is None for x in links):
        return "null_link"
    if any(len(x) > MAX_LEN for x in links):
        return "link_too_long"
    rt = rec.get("redirect_type")
    if rt is not None and redirect_int(rt) is None:
        return "bad_redirect_type"
    return None


@dataclass
class Model:
    urls: Dict[str, dict]
    links: List[Tuple[int, int]]
    redirects: Dict[int, dict]
    pages: Dict[int, dict]
    next_id: int
    by_id: Dict[int, str] = field(default_factory=dict)

    @classmethod
    def from_rows(cls, urls, links, redirects, pages):
        u = {r["url"]: dict(r) for r in urls}
        ids = [r["id"] for r in urls] + [r["canonical_url_id"] or 0 for r in urls]
        ids += [x for l in links for x in (l["source_url_id"], l["destination_url_id"])]
        ids += [x for r in redirects for x in (r["source_url_id"], r["destination_url_id"])]
        ids += [p["url_id"] for p in pages]
        m = cls(u, [(l["source_url_id"], l["destination_url_id"]) for l in links],
                {r["source_url_id"]: dict(r) for r in redirects},
                {p["url_id"]: dict(p) for p in pages}, max(ids + [0]) + 1)
        m.by_id = {r["id"]: r["url"] for r in urls}
        return m

    def _ensure(self, url, now):
        if url not in self.urls:
            self.urls[url] = dict(id=self.next_id, url=url, failed_tries=0, last_crawled_at=None,
                                  queued=False, created_at=now, canonical_url_id=None)
            self.by_id[self.next_id] = url
            self.next_id += 1
        return self.urls[url]["id"]

    def _touch(self, url, now):
        r = self.urls[url]
        r["failed_tries"], r["queued"], r["last_crawled_at"] = 0, False, now

    def apply_batch(self, records: List[dict], now) -> bool:
        """Apply one batch; False (and no change) if any record is invalid."""
        if any(reason(r) for r in records):
            return False
        win: Dict[str, dict] = {}
        for r in sorted(records, key=lambda r: r["batch_pos"]):
            win.setdefault(r["url"], r)
        W = list(win.values())
        for r in W:
            self._ensure(r["url"], now)
            self._touch(r["url"], now)
        for r in W:
            if r.get("old_url") is not None:
                self._ensure(r["old_url"], now)
        seen = set()
        for r in sorted(W, key=lambda r: r["batch_pos"]):
            rt = redirect_int(r.get("redirect_type"))
            old = r.get("old_url")
            if old is not None and rt is not None and old != r["url"] and old not in seen:
                seen.add(old)
                sid, did = self.urls[old]["id"], self.urls[r["url"]]["id"]
                if sid in self.redirects:
                    self.redirects[sid].update(destination_url_id=did, redirect_type=rt)
                else:
                    self.redirects[sid] = dict(source_url_id=sid, destination_url_id=did,
                                               redirect_type=rt, created_at=now)
        for r in W:
            if r.get("redirect_type") is None:
                self.redirects.pop(self.urls[r["url"]]["id"], None)
        for r in W:
            if r.get("canonical_url") is not None:
                self._ensure(r["canonical_url"], now)
        for r in W:
            c = r.get("canonical_url")
            self.urls[r["url"]]["canonical_url_id"] = None if c is None else self.urls[c]["id"]
        fetched = {self.urls[r["url"]]["id"] for r in W}
        self.links = [l for l in self.links if l[0] not in fetched]
        for r in W:
            for t in r.get("links") or []:
                self._ensure(t, now)
        added = set()
        for r in W:
            for t in r.get("links") or []:
                added.add((self.urls[r["url"]]["id"], self.urls[t]["id"]))
        self.links += sorted(added)
        done = set()
        for r in sorted(W, key=lambda r: r["batch_pos"]):
            target = r.get("canonical_url") or r["url"]
            tid = self.urls[target]["id"]
            if tid in done:
                continue
            done.add(tid)
            fields = {f: r.get(f) for f in ("title", "description", "content", "metadata", "icon")}
            if tid in self.pages:
                self.pages[tid].update(fields)
            else:
                self.pages[tid] = dict(url_id=tid, created_at=now, **fields)
        for r in W:
            for f in ("url", "old_url", "canonical_url"):
                if r.get(f) is not None:
                    self._touch(r[f], now)
        return True

    def apply_report(self, url, tries, threshold=5):
        if url not in self.urls:
            return
        row = self.urls[url]
        row["failed_tries"] = tries
        if tries >= threshold:
            self.delete_ids({row["id"]})

    def delete_ids(self, ids):
        for u in [u for u, r in self.urls.items() if r["id"] in ids]:
            del self.urls[u]
        for i in ids:
            self.by_id.pop(i, None)
            self.pages.pop(i, None)
        self.links = [l for l in self.links if l[0] not in ids and l[1] not in ids]
        self.redirects = {k: v for k, v in self.redirects.items()
                          if k not in ids and v["destination_url_id"] not in ids}
        for r in self.urls.values():
            if r["canonical_url_id"] in ids:
                r["canonical_url_id"] = None

    def url_of(self, i):
        return self.by_id.get(i)


def batches_in_order(records: List[dict]):
    """Distinct records grouped by batch, in (submitted_at, batch_id) order."""
    seen = {}
    for r in records:
        seen[(r["batch_id"], r["batch_pos"])] = r
    groups: Dict[int, List[dict]] = {}
    for r in seen.values():
        groups.setdefault(r["batch_id"], []).append(r)
    return sorted(groups.items(), key=lambda kv: (kv[1][0]["submitted_at"], kv[0]))


def _text(v):
    import json
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


FIELDS = ["url", "old_url", "title", "description", "content", "icon", "metadata",
          "redirect_type", "canonical_url"]


def parse_payload(body):
    """``None`` when the body is not a JSON array, else its elements as records."""
    import json
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    out = []
    for pos, e in enumerate(v):
        e = e if isinstance(e, dict) else {}
        rec = {f: _text(e.get(f)) for f in FIELDS}
        links = e.get("links")
        rec["links_not_array"] = "links" in e and not isinstance(links, list)
        rec["links"] = [_text(x) for x in links] if isinstance(links, list) else None
        rec["batch_pos"] = pos
        out.append(rec)
    return out


def payload_verdict(body):
    """``(reason, bad_pos)`` of a payload; ``(None, None)`` when valid."""
    recs = parse_payload(body)
    if recs is None:
        return "not_json_array", None
    for r in recs:
        why = reason(r, r["links_not_array"])
        if why:
            return why, r["batch_pos"]
    return None, None
