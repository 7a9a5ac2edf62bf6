"""Reading Turtle manifests into RDF triples, one document per row, inside Spark tasks.

Covers the RDF 1.1 Turtle used by submission manifests: @base / @prefix (and the SPARQL-style
BASE / PREFIX), relative IRIs, prefixed names, ``a``, ``;`` and ``,`` lists, nested ``[ ]``
blank nodes, ``( )`` collections, blank-node labels, short and long strings with escapes,
language tags, datatypes, numbers and booleans, and comments. Anything else is a syntax
error, which marks the whole document unreadable. Blank nodes are numbered per document in
reading order, so a retried task gives the same labels.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD_STRING = XSD + "string"
RDF_LANG_STRING = RDF + "langString"


class TurtleError(ValueError):
    pass


#: Characters that may start a name, and those that may follow, as the Turtle grammar has them.
NAME_START = (r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D\u2070-\u218F"
              r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\U00010000-\U000EFFFF")
NAME_REST = NAME_START + r"0-9_\u00B7\u0300-\u036F\u203F-\u2040"

_TOKEN = re.compile(r"""
    (?P<ws>[ \t\r\n]+|\#[^\r\n]*)
  | (?P<iri><[^<>"{}|^`\\\x00-\x20]*(?:\\[uU][0-9A-Fa-f]+[^<>"{}|^`\\\x00-\x20]*)*>)
  | (?P<long>\"\"\"(?:[^"\\]|\\.|"(?!""))*\"\"\"|'''(?:[^'\\]|\\.|'(?!''))*''')
  | (?P<str>"(?:[^"\\\r\n]|\\.)*"|'(?:[^'\\\r\n]|\\.)*')
  | (?P<directive>@prefix\b|@base\b)
  | (?P<lang>@[A-Za-z]+(?:-[A-Za-z0-9]+)*)
  | (?P<dtype>\^\^)
  | (?P<bnode>_:[START0-9_](?:[REST.\-]*[REST\-])?)
  | (?P<num>[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+|[0-9]+[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+))
  | (?P<pname>(?:[START](?:[REST.\-]*[REST\-])?)?:(?:(?:[START0-9_:]|%[0-9A-Fa-f]{2}|\\[-_~.!$&'()*+,;=/?\#@%])
              (?:(?:[REST.:\-]|%[0-9A-Fa-f]{2}|\\[-_~.!$&'()*+,;=/?\#@%])*(?:[REST:\-]|%[0-9A-Fa-f]{2}|\\[-_~.!$&'()*+,;=/?\#@%]))?)?)
  | (?P<word>[A-Za-z]+)
  | (?P<punct>[.;,\[\]()])
""".replace("START", NAME_START).replace("REST", NAME_REST), re.VERBOSE)

_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _unescape_string(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\":
            out.append(c)
            i += 1
            continue
        if i + 1 >= len(s):
            raise TurtleError("dangling escape")
        e = s[i + 1]
        if e in _ESCAPES:
            out.append(_ESCAPES[e])
            i += 2
        elif e in "uU":
            n = 4 if e == "u" else 8
            h = s[i + 2:i + 2 + n]
            if len(h) != n or not all(ch in "0123456789abcdefABCDEF" for ch in h):
                raise TurtleError("bad unicode escape")
            out.append(chr(int(h, 16)))
            i += 2 + n
        else:
            raise TurtleError(f"bad escape \\{e}")
    return "".join(out)


def _unescape_iri(s: str) -> str:
    return re.sub(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})", lambda m: chr(int(m.group(1) or m.group(2), 16)), s)


def _tokens(text: str):
    pos, n = 0, len(text)
    while pos < n:
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise TurtleError(f"unexpected text at offset {pos}: {text[pos:pos + 20]!r}")
        pos = m.end()
        kind = m.lastgroup
        if kind != "ws":
            yield kind, m.group(kind)
    yield "eof", ""


class _Parser:
    def __init__(self, text: str, base: str | None):
        self.toks = list(_tokens(text))
        self.i = 0
        self.base = base or ""
        self.prefixes: dict[str, str] = {}
        self.triples: list[tuple] = []
        self.n_blank = 0

    def peek(self):
        return self.toks[self.i]

    def take(self, kind=None, value=None):
        k, v = self.toks[self.i]
        if (kind and k != kind) or (value is not None and v != value):
            raise TurtleError(f"expected {value or kind}, found {v!r}")
        self.i += 1
        return k, v

    def new_blank(self) -> str:
        self.n_blank += 1
        return f"b{self.n_blank - 1}"

    def resolve(self, iri: str) -> str:
        iri = _unescape_iri(iri)
        if re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", iri):
            return iri
        return urljoin(self.base, iri) if self.base else iri

    def pname(self, v: str) -> str:
        prefix, local = v.split(":", 1)
        if prefix not in self.prefixes:
            raise TurtleError(f"undeclared prefix {prefix!r}")
        local = re.sub(r"\\(.)", r"\1", local)
        return self.prefixes[prefix] + local

    def parse(self):
        while self.peek()[0] != "eof":
            self.statement()
        return self

    def statement(self):
        k, v = self.peek()
        if k == "directive":
            self.take()
            if v == "@prefix":
                self.prefix_decl()
            else:
                self.base = self.resolve(self.take("iri")[1][1:-1])
            self.take("punct", ".")
        elif k == "word" and v.upper() in ("PREFIX", "BASE"):
            self.take()
            if v.upper() == "PREFIX":
                self.prefix_decl()
            else:
                self.base = self.resolve(self.take("iri")[1][1:-1])
        else:
            self.triples_stmt()
            self.take("punct", ".")

    def prefix_decl(self):
        k, v = self.take("pname")
        if not v.endswith(":") or v.count(":") != 1:
            raise TurtleError("bad prefix name")
        self.prefixes[v[:-1]] = self.resolve(self.take("iri")[1][1:-1])

    def triples_stmt(self):
        k, v = self.peek()
        if k == "punct" and v == "[":
            subj = self.blank_property_list()
            if self.peek() != ("punct", "."):
                self.predicate_object_list(subj)
        else:
            subj = self.subject()
            self.predicate_object_list(subj)

    def subject(self):
        k, v = self.peek()
        if k == "iri":
            self.take()
            return ("iri", self.resolve(v[1:-1]))
        if k == "pname":
            self.take()
            return ("iri", self.pname(v))
        if k == "bnode":
            self.take()
            return ("bnode", self.label(v))
        if k == "punct" and v == "(":
            return self.collection()
        raise TurtleError(f"bad subject {v!r}")

    def label(self, v: str) -> str:
        key = "label:" + v[2:]
        if key not in self.prefixes:
            self.prefixes[key] = self.new_blank()
        return self.prefixes[key]

    def predicate_object_list(self, subj):
        while True:
            pred = self.verb()
            self.object_list(subj, pred)
            if self.peek() != ("punct", ";"):
                return
            while self.peek() == ("punct", ";"):
                self.take()
            k, v = self.peek()
            if k == "punct" and v in (".", "]"):
                return

    def verb(self):
        k, v = self.peek()
        if k == "word" and v == "a":
            self.take()
            return RDF + "type"
        if k == "iri":
            self.take()
            return self.resolve(v[1:-1])
        if k == "pname":
            self.take()
            return self.pname(v)
        raise TurtleError(f"bad predicate {v!r}")

    def object_list(self, subj, pred):
        self.emit(subj, pred, self.object())
        while self.peek() == ("punct", ","):
            self.take()
            self.emit(subj, pred, self.object())

    def emit(self, subj, pred, obj):
        self.triples.append((subj, pred, obj))

    def object(self):
        k, v = self.peek()
        if k in ("iri", "pname", "bnode"):
            return self.subject()
        if k == "punct" and v == "[":
            return self.blank_property_list()
        if k == "punct" and v == "(":
            return self.collection()
        if k in ("str", "long"):
            self.take()
            text = _unescape_string(v[3:-3] if k == "long" else v[1:-1])
            k2, v2 = self.peek()
            if k2 == "lang":
                self.take()
                return ("literal", text, RDF_LANG_STRING, v2[1:])
            if k2 == "dtype":
                self.take()
                k3, v3 = self.take()
                if k3 == "iri":
                    return ("literal", text, self.resolve(v3[1:-1]), None)
                if k3 == "pname":
                    return ("literal", text, self.pname(v3), None)
                raise TurtleError("bad datatype")
            return ("literal", text, XSD_STRING, None)
        if k == "num":
            self.take()
            dt = "double" if ("e" in v or "E" in v) else ("decimal" if "." in v else "integer")
            return ("literal", v, XSD + dt, None)
        if k == "word" and v in ("true", "false"):
            self.take()
            return ("literal", v, XSD + "boolean", None)
        raise TurtleError(f"bad object {v!r}")

    def blank_property_list(self):
        self.take("punct", "[")
        node = ("bnode", self.new_blank())
        if self.peek() != ("punct", "]"):
            self.predicate_object_list(node)
        self.take("punct", "]")
        return node

    def collection(self):
        self.take("punct", "(")
        items = []
        while self.peek() != ("punct", ")"):
            items.append(self.object())
        self.take("punct", ")")
        if not items:
            return ("iri", RDF + "nil")
        nodes = [("bnode", self.new_blank()) for _ in items]
        for j, (node, item) in enumerate(zip(nodes, items)):
            self.emit(node, RDF + "first", item)
            self.emit(node, RDF + "rest", nodes[j + 1] if j + 1 < len(nodes) else ("iri", RDF + "nil"))
        return nodes[0]


def parse_turtle(text: str, base: str | None = None) -> tuple[list[tuple], dict[str, str]]:
    """Triples (s, s_kind, p, o, o_kind, datatype, lang), duplicates removed in order, and the prefix map."""
    p = _Parser(text, base).parse()
    seen, out = set(), []
    for (sk, s), pred, obj in p.triples:
        if obj[0] == "literal":
            row = (s, sk, pred, obj[1], "literal", obj[2], obj[3])
        else:
            row = (s, sk, pred, obj[1], obj[0], None, None)
        if row not in seen:
            seen.add(row)
            out.append(row)
    prefixes = {k: v for k, v in p.prefixes.items() if not k.startswith("label:")}
    return out, prefixes


PARSED_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("s", T.StringType()),
    T.StructField("s_kind", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()),
    T.StructField("o_kind", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("namespace", T.StringType()),
])


def _parse_batch(batches):
    cols = PARSED_SCHEMA.fieldNames()
    for pdf in batches:
        rows = []
        for uuid, content in zip(pdf["uuid"], pdf["content"]):
            try:
                if content is None:
                    raise TurtleError("no document")
                triples, prefixes = parse_turtle(content)
            except (TurtleError, ValueError, RecursionError):
                rows.append((uuid, "bad_input_graph", "error") + (None,) * 9)
                continue
            for s, sk, p, o, ok, dt, lang in triples:
                rows.append((uuid, "working", "triple", s, sk, p, o, ok, dt, lang, None, None))
            for prefix, ns in prefixes.items():
                rows.append((uuid, "working", "prefix") + (None,) * 7 + (prefix, ns))
            if not triples:
                rows.append((uuid, "working", "empty") + (None,) * 9)
        yield pd.DataFrame(rows, columns=cols)


def parse_documents(docs: DataFrame) -> DataFrame:
    """(uuid, content) -> parsed rows: kind 'triple', 'prefix', 'empty' or 'error' (bad_input_graph)."""
    return docs.select("uuid", "content").mapInPandas(_parse_batch, PARSED_SCHEMA)
