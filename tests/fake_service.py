"""A made-up sales service for the fetcher tests: store 1 has two pages, store 2 fails."""

from __future__ import annotations

import json


def fetch(base_url, store_id, sale_date, page, token, timeout):
    if token != "test-token":
        return 401, None
    if store_id == 2:
        return 503, None
    if page <= 2:
        return 200, json.dumps([{"client": f"Client {page}", "purchase_date": sale_date,
                                 "product": "Item", "price": page}])
    return 200, "[]"
