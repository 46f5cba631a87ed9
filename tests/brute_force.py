"""Row-by-row reference implementations of load and least-squares logic that SQL cannot express."""

import math
import re
import unicodedata
from collections import defaultdict
from xml.etree import ElementTree

import numpy as np


def parse_integer(text, bits=64):
    if text is not None and re.fullmatch(r"[+-]?[0-9]+", text):
        return int(text) if -(1 << bits - 1) <= int(text) < 1 << bits - 1 else None
    return None


def parse_number(text):
    if (
        text is not None
        and re.fullmatch(r" *[0-9eE.+-]+ *", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    return None


def get_query_parameter(url, name):
    pairs = (pair.partition("=") for pair in url.partition("?")[2].split("&"))
    return next((value for key, _, value in pairs if key == name), "")


def parse_requested_ids(url):
    return [
        item_id
        for item_id in map(parse_integer, get_query_parameter(url, "id").split(","))
        if item_id is not None
    ]


def parse_xml_root(body, clean=True):
    """Return the root element of an XML body, or None if it is missing or malformed."""
    if body is None:
        return None
    if clean:
        body = "".join(
            char for char in body.lstrip(".") if unicodedata.category(char)[0] != "C"
        )
    try:
        return ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return None


def sort_by_raw_id(responses):
    return sorted(responses, key=lambda response: response["raw_id"])


def filter_ok_responses(responses):
    return [
        response
        for response in sort_by_raw_id(responses)
        if response["status"] == "200"
    ]


def parse_catalog_rows(root):
    rows, errors = [], set()
    for position, item in enumerate(root.findall("item"), 1):
        if item.get("type") in ("thing", "videogamehardware"):
            continue
        total = _get_child_attribute(item, "comments", "totalitems")
        row = {
            "item_pos": position,
            "item_id": parse_integer(item.get("id")),
            "item_type": item.get("type", ""),
            "item_name": _get_child_attribute(item, "name", "value"),
            "year_published": _get_child_attribute(item, "yearpublished", "value"),
            "image": _get_child_text(item, "image"),
            "thumbnail": _get_child_text(item, "thumbnail"),
            "ratings_count": parse_integer(total or "0", 32),
        }
        required_values = {"bad_id": row["item_id"], "no_name": item.find("name")}
        required_values["bad_total"] = row["ratings_count"]
        errors |= {error for error, value in required_values.items() if value is None}
        rows.append(row)
    return rows, errors


def parse_rating_rows(root):
    games = root.findall("item[@type='boardgame']")
    rows = [
        {
            "user_name": comment.get("username", ""),
            "item_id": parse_integer(game.get("id")),
            "rating": _to_float32(parse_number(comment.get("rating"))),
            "comment": comment.get("value", ""),
        }
        for game in games
        for comment in game.findall("comments/comment")
    ]
    errors = {"bad_id" for game in games if parse_integer(game.get("id")) is None}
    errors |= {"bad_rating" for row in rows if not math.isfinite(row["rating"])}
    return [
        row | {"rating_pos": position} for position, row in enumerate(rows, 1)
    ], errors


def parse_responses(responses, parse_rows):
    """Return the rows parsed from valid responses, and the rejected responses with reasons."""
    valid_rows, rejected = [], []
    for response in filter_ok_responses(responses):
        root = parse_xml_root(response["body"])
        rows, errors = ([], {"bad_xml"}) if root is None else parse_rows(root)
        if errors:
            error_priority = ["bad_xml", "bad_id", "no_name", "bad_total", "bad_rating"]
            rejected.append(
                response | {"reason": min(errors, key=error_priority.index)}
            )
        else:
            valid_rows += [row | {"raw_id": response["raw_id"]} for row in rows]
    return valid_rows, rejected


def load_catalog(responses):
    return parse_responses(responses, parse_catalog_rows)[0]


def load_ratings(responses):
    rows = parse_responses(responses, parse_rating_rows)[0]
    user_names = dict.fromkeys(row["user_name"] for row in rows)
    user_ids = {name: user_id for user_id, name in enumerate(user_names, 1)}
    return [
        row | {"rating_id": rating_id, "user_id": user_ids[row["user_name"]]}
        for rating_id, row in enumerate(rows, 1)
    ]


def get_stored_user_ids(ratings):
    """Map each user name to its earliest non-null user id in the stored ratings."""
    newest_first = sorted(ratings, key=lambda row: -row["rating_id"])
    name_id_pairs = ((row["user_name"], row["user_id"]) for row in newest_first)
    return {
        name: user_id for name, user_id in name_id_pairs if None not in (name, user_id)
    }


def filter_complete_ratings(ratings):
    return [
        row
        for row in ratings
        if None not in (row["user_id"], row["item_id"], row["rating"])
    ]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def solve_ridge_vectors(ratings, key, fixed_factors, reg):
    """Solve a ridge regression for each id in column `key`, holding the opposite factors fixed."""
    other_key = "item_id" if key == "user_id" else "user_id"
    factors = {}
    for id_, rows in group_by_key(ratings, key).items():
        design = np.array([fixed_factors[row[other_key]] for row in rows], dtype=float)
        gram = design.T @ design + reg * len(rows) * np.eye(design.shape[1])
        factors[id_] = np.linalg.solve(gram, design.T @ [row["rating"] for row in rows])
    return factors


def mean_squared_error(ratings, user_factors, item_factors):
    errors = [
        row["rating"] - user_factors[row["user_id"]] @ item_factors[row["item_id"]]
        for row in ratings
    ]
    return float(np.mean(np.square(errors))) if errors else None


def vectors_by_id(rows, key):
    return {row[key]: np.array(row["features"], dtype=float) for row in rows}


def _get_child_attribute(item, tag, attribute):
    child = item.find(tag)
    return "" if child is None else child.get(attribute, "")


def _get_child_text(item, tag):
    return "".join(text for child in item.findall(tag) for text in child.itertext())


def _to_float32(value):
    with np.errstate(over="ignore"):
        return float(np.float32(value))
