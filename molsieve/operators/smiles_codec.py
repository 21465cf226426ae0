"""Text <-> graph steps for SMILES, run inside Arrow-batched UDFs.

These are the only per-row Python steps of the molecule jobs. ``parse``
turns a SMILES text into atom and bond records; ``write`` turns a graph back
into text, visiting atoms in the order given by a key per atom (canonical
ranks or seeded random numbers). Everything else about molecules, such as
hydrogens, masses, descriptors and canonical ranks, is computed by Spark
expressions over the arrays produced here.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Element symbols of the periodic table, hydrogen to oganesson.
ELEMENTS = frozenset("""H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge
As Se Br Kr Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb
Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs
Mt Ds Rg Cn Nh Fl Mc Lv Ts Og""".split())

# Atoms that may be written without brackets (the SMILES organic subset) and
# the aromatic symbols, bracketed or not.
ORGANIC = frozenset("B C N O P S F Cl Br I".split())
AROMATIC = frozenset("b c n o p s se as te".split())

_TOKEN = re.compile(r"\[[^\]]*\]|Br|Cl|B|C|N|O|P|S|F|I|b|c|n|o|p|s|\*|[-=#$:/\\]|[().]|%\d\d|\d")
_BRACKET = re.compile(
    r"^\[(\d+)?([A-Z][a-z]?|se|as|te|[bcnops]|\*)(@@|@(?:TH[12]|AL[12]|SP[123]|TB\d{1,2}|OH\d{1,2})?)?"
    r"(H\d?)?((?:\+\+?|--?)\d?)?(?::(\d+))?\]$")
_WHITESPACE = re.compile(r"[ \t\r\n]")
_BOND_ORDER = {"-": 1, "=": 2, "#": 3, "$": 4, ":": 5, "/": 1, "\\": 1}
AROMATIC_ORDER = 5

ATOM_TYPE = T.StructType([
    T.StructField("el", T.StringType()),        # element, first letter upper-case; '*' for a point
    T.StructField("arom", T.BooleanType()),
    T.StructField("charge", T.IntegerType()),
    T.StructField("hexp", T.IntegerType()),      # hydrogens written in brackets; -1 when implicit
    T.StructField("iso", T.IntegerType()),       # 0 when none
    T.StructField("chiral", T.StringType()),
    T.StructField("label", T.IntegerType()),     # atom-map number, e.g. [*:2]; -1 when none
    T.StructField("bracket", T.BooleanType()),
    T.StructField("ring", T.BooleanType()),      # atom lies on a ring
    T.StructField("nbrs", T.ArrayType(T.StructType([   # neighbours with the bond order to each
        T.StructField("j", T.IntegerType()), T.StructField("order", T.IntegerType())]))),
    T.StructField("h", T.IntegerType()),         # total hydrogens, implicit or written
    T.StructField("implicit_h", T.IntegerType()),  # hydrogens the atom would get unbracketed
    T.StructField("valence", T.IntegerType()),   # bond orders (aromatic as 1) plus hydrogens
    T.StructField("heavy_degree", T.IntegerType()),
    T.StructField("triple", T.BooleanType()),    # atom carries a triple bond
    T.StructField("nbr_double_onps", T.BooleanType()),          # a neighbour has =O, =N, =P or =S
    T.StructField("nbr_single_acyclic_double_onps", T.BooleanType()),  # same, acyclic, via a single bond
    T.StructField("tags", T.ArrayType(T.StringType())),  # neighbours as bond order + symbol, e.g. '2O', '5c'
])
BOND_TYPE = T.StructType([
    T.StructField("a", T.IntegerType()),
    T.StructField("b", T.IntegerType()),
    T.StructField("order", T.IntegerType()),    # 1, 2, 3, 4 (quadruple) or 5 (aromatic)
    T.StructField("stereo", T.StringType()),    # '/', '\\' or ''
    T.StructField("ring", T.BooleanType()),     # bond lies on a ring
    T.StructField("rotatable", T.BooleanType()),  # acyclic single bond between non-terminal heavy atoms
])
GRAPH_TYPE = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("atoms", T.ArrayType(ATOM_TYPE)),
    T.StructField("bonds", T.ArrayType(BOND_TYPE)),
    T.StructField("components", T.IntegerType()),
    T.StructField("aromatic_rings", T.IntegerType()),   # cycle rank of the aromatic-bond subgraph
    T.StructField("longest_chain", T.IntegerType()),    # longest unbranched acyclic carbon chain
])

# Default valences of the organic subset, used to infer implicit hydrogens.
DEFAULT_VALENCES = {"B": (3,), "C": (4,), "N": (3, 5), "O": (2,), "P": (3, 5), "S": (2, 4, 6),
                    "F": (1,), "Cl": (1,), "Br": (1,), "I": (1,), "*": (0,)}


# A molecule's graph takes about 50 kB as Python objects and a tenth of that in Arrow, so only this many are held at once.
ROWS_AT_ONCE = 200


def _arrow_udf(return_type):
    """An Arrow-batched UDF over lists of values that the optimizer evaluates exactly once, where it is written.

    A batch is worked off in short runs of rows, so that the memory of a
    worker depends neither on the size of the table nor on that of a batch.

    The functions are deterministic, but a deterministic Python UDF may be
    copied into pushed-down filters (evaluated twice, and before any
    repartition meant to spread it); marking it non-deterministic keeps the
    single evaluation in place.
    """
    arrow_type = to_arrow_type(return_type)

    def wrap(fn):
        def in_runs(first: pa.Array, *others: pa.Array) -> pa.Array:
            columns = (first, *others)
            runs = [pa.array(fn(*[c.slice(start, ROWS_AT_ONCE).to_pylist() for c in columns]), arrow_type)
                    for start in range(0, len(first), ROWS_AT_ONCE)]
            return pa.concat_arrays(runs) if runs else pa.array([], arrow_type)

        return F.arrow_udf(in_runs, return_type).asNondeterministic()

    return wrap


class SmilesError(ValueError):
    pass


class Atom(NamedTuple):
    """An atom as written, with the meanings of :data:`ATOM_TYPE`."""
    el: str
    arom: bool
    charge: int = 0
    hexp: int = -1
    iso: int = 0
    chiral: str = ""
    label: int = -1
    bracket: bool = False


class Graph(NamedTuple):
    """What a molecule's text depends on: its atoms, each one's neighbours as (atom, bond order), and which lie on rings."""
    atoms: list[Atom]
    near: list[list[tuple[int, int]]]
    ring: list[bool]


@lru_cache(maxsize=10_000)
def _bracket_atom(tok: str) -> Atom:
    m = _BRACKET.match(tok)
    if not m:
        raise SmilesError(f"bad bracket atom {tok}")
    iso, sym, chiral, hs, charge, label = m.groups()
    arom = sym in AROMATIC
    el = sym[0].upper() + sym[1:] if arom else sym
    if el != "*" and el not in ELEMENTS:
        raise SmilesError(f"unknown element {sym}")
    if charge:
        sign = 1 if charge[0] == "+" else -1
        digits = charge.lstrip("+-")
        q = sign * (int(digits) if digits else len(charge))
    else:
        q = 0
    return Atom(el, arom, q, (int(hs[1:]) if len(hs) > 1 else 1) if hs else 0, int(iso) if iso else 0, chiral or "",
                int(label) if label else -1, True)


_PLAIN_ATOMS = {tok: Atom(tok.upper() if tok in AROMATIC else tok, tok in AROMATIC) for tok in (*ORGANIC, *AROMATIC, "*")}


def _mark_rings(n: int, bonds: list[list]) -> None:
    """Flag ring bonds and atoms: a bond is on a ring unless it is a bridge."""
    adj = [[] for _ in range(n)]
    for k, b in enumerate(bonds):
        adj[b[0]].append((b[1], k))
        adj[b[1]].append((b[0], k))
    disc, low = [-1] * n, [0] * n
    timer = 0
    for root in range(n):
        if disc[root] >= 0:
            continue
        disc[root] = low[root] = timer
        timer += 1
        stack = [(root, -1, iter(adj[root]))]
        while stack:
            v, via, it = stack[-1]
            advanced = False
            for w, k in it:
                if k == via:
                    continue
                if disc[w] < 0:
                    disc[w] = low[w] = timer
                    timer += 1
                    stack.append((w, k, iter(adj[w])))
                    advanced = True
                    break
                if disc[w] < disc[v]:
                    bonds[k][4] = True
                low[v] = min(low[v], disc[w])
            if not advanced:
                stack.pop()
                if stack:
                    u = stack[-1][0]
                    low[u] = min(low[u], low[v])
                    if low[v] <= disc[u]:
                        bonds[via][4] = True
    return None


def _tokens(smiles: str) -> tuple[list[str], int]:
    """The tokens of a text up to the first character that belongs to none, and its position."""
    tokens = _TOKEN.findall(smiles)
    if sum(map(len, tokens)) == len(smiles):
        return tokens, len(smiles)
    tokens, end = [], 0
    for m in _TOKEN.finditer(smiles):
        if m.start() != end:
            break
        tokens.append(m.group())
        end = m.end()
    return tokens, end


def _read(smiles: str) -> tuple[list[Atom], list[list], list[bool]]:
    """Atoms, bonds as ``[a, b, order, stereo, ring]`` in text order, and which atoms lie on rings."""
    atoms: list[Atom] = []
    bonds: list[list] = []
    up: list[int] = []  # the bond by which the text reaches each atom
    prev = -1
    branch: list[int] = []
    rings: dict[int, tuple[int, str | None]] = {}
    closures: list[list] = []
    pending: str | None = None
    tokens, end = _tokens(smiles)
    for tok in tokens:
        atom = _PLAIN_ATOMS.get(tok)
        if atom is None and tok[0] == "[":
            atom = _bracket_atom(tok)
        if atom is not None:
            idx = len(atoms)
            atoms.append(atom)
            up.append(len(bonds))
            if prev >= 0:
                bonds.append(_bond(atoms, prev, idx, pending))
            pending = None
            prev = idx
        elif tok == "(":
            if prev < 0 or pending is not None:
                raise SmilesError("misplaced branch")
            branch.append(prev)
        elif tok == ")":
            if not branch or pending is not None:
                raise SmilesError("unbalanced branch")
            prev = branch.pop()
        elif tok in _BOND_ORDER:
            if pending is not None or prev < 0:
                raise SmilesError(f"misplaced bond {tok!r}")
            pending = tok
        elif tok == ".":
            if pending is not None or prev < 0:
                raise SmilesError("misplaced dot")
            prev = -1
        else:
            if prev < 0:
                raise SmilesError("ring label without atom")
            label = int(tok.lstrip("%"))  # %01 and 1 are the same label
            if label in rings:
                other, sym = rings.pop(label)
                if sym and pending and sym != pending:
                    raise SmilesError("conflicting ring bond")
                if other == prev or any(b[1] in (other, prev) and b[0] in (other, prev) for b in bonds):
                    raise SmilesError("duplicate bond")
                closures.append(_bond(atoms, other, prev, pending or sym))
                bonds.append(closures[-1])
            else:
                rings[label] = (prev, pending)
            pending = None
    if end < len(smiles):
        raise SmilesError(f"unexpected character {smiles[end]!r} at {end}")
    if branch:
        raise SmilesError("unclosed branch")
    if rings:
        raise SmilesError("unclosed ring")
    if pending is not None:
        raise SmilesError("dangling bond")
    if not atoms:
        raise SmilesError("no atoms")
    if "." in smiles:  # a ring label may join two parts of the text without closing a ring
        _mark_rings(len(atoms), bonds)
    else:
        for closure in closures:
            closure[4] = True
            x, y = closure[0], closure[1]
            while x != y:
                if x < y:
                    x, y = y, x
                bond = bonds[up[x]]
                bond[4] = True
                x = bond[0]
    ring = [False] * len(atoms)
    for b in bonds:
        if b[4]:
            ring[b[0]] = ring[b[1]] = True
        elif b[2] == AROMATIC_ORDER:  # an unmarked bond that joins two aromatic rings is a single bond
            b[2] = 1
    for atom, on_ring in zip(atoms, ring):
        if atom.arom and not on_ring:
            raise SmilesError("aromatic atom outside a ring")
    return atoms, bonds, ring


def _checked_read(smiles: str | None) -> tuple[str | None, tuple]:
    """``(error, what _read returns)``; text after the first white space is a title and is ignored, as SMILES readers do."""
    if smiles is None:
        return "null", ([], [], [])
    smiles = _WHITESPACE.split(smiles, 1)[0]
    if smiles == "":
        return "empty", ([], [], [])
    try:
        return None, _read(smiles)
    except SmilesError as exc:
        return f"parse: {exc}", ([], [], [])


def parse(smiles: str | None, light: bool = False) -> tuple[str | None, list[dict], list[dict]]:
    """Parse one SMILES text into ``(error, atoms, bonds)``; ``error`` is None when valid.

    Text after the first white space is a title and is ignored, so ``CCO\tCPD-1``
    and ``CCO\r`` read as ethanol. ``light`` skips the facts only descriptors need.
    """
    e, (atoms, bonds, ring) = _checked_read(smiles)
    if e:
        return e, [], []
    return _finish([a._asdict() | {"ring": r} for a, r in zip(atoms, ring)],
                   [{"a": a, "b": b, "order": order, "stereo": stereo, "ring": r, "rotatable": False}
                    for a, b, order, stereo, r in bonds], light)


def read_graph(smiles: str | None) -> tuple[str | None, Graph | None]:
    """``(error, graph)`` of one SMILES text, for steps that only write molecules again."""
    e, (atoms, bonds, ring) = _checked_read(smiles)
    if e:
        return e, None
    near: list[list[tuple[int, int]]] = [[] for _ in atoms]
    for a, b, order, _, _ in bonds:
        near[a].append((b, order))
        near[b].append((a, order))
    return None, Graph(atoms, near, ring)


def _finish(atoms: list[dict], bonds: list[dict], light: bool = False) -> tuple[str | None, list[dict], list[dict]]:
    """Neighbour lists and atom facts of a freshly built graph with known ring flags.

    Cutting, joining and recharging molecules at acyclic bonds never changes
    ring membership. ``light`` skips the facts only descriptors need, for
    graphs that are only written out again.
    """
    for a in atoms:
        if a["arom"] and not a["ring"]:
            return "parse: aromatic atom outside a ring", [], []
        a["nbrs"] = []
    for b in bonds:
        atoms[b["a"]]["nbrs"].append({"j": b["b"], "order": b["order"]})
        atoms[b["b"]]["nbrs"].append({"j": b["a"], "order": b["order"]})
    _atom_facts(atoms, bonds, light)
    return None, atoms, bonds


def points(atoms: list[Atom]) -> list[int]:
    """Indices of attachment atoms in attachment order: by point number when all are numbered, else text order."""
    idx = [i for i, a in enumerate(atoms) if a.el == "*"]
    if idx and all(atoms[i].label >= 0 for i in idx):
        idx.sort(key=lambda i: atoms[i].label)
    return idx


@lru_cache(maxsize=1_000)
def _piece(smiles: str | None) -> tuple[str | None, Graph | None]:
    """A parsed scaffold or decoration, only to be read: the frequent ones are kept."""
    return read_graph(smiles)


def _decoration(text: str | None) -> tuple[str | None, Graph | None]:
    return _piece(text if text is None or "*" in text else "*" + text)


def join_pieces(scaffold: str, decorations: list[str]) -> tuple[str | None, Graph | None]:
    """Bond the i-th decoration to the i-th attachment point of the scaffold.

    Each decoration's first ``*`` marks its root; both ``*`` atoms disappear and
    their neighbours are joined with the scaffold's attachment bond order.
    """
    e, core = _piece(scaffold)
    if e:
        return f"scaffold {e}", None
    pts = points(core.atoms)
    if len(pts) != len(decorations):
        return "point count differs from decoration count", None
    atoms, near, ring = core.atoms.copy(), core.near.copy(), core.ring.copy()
    joins = []
    for p, text in zip(pts, decorations):
        e, piece = _decoration(text)
        if e:
            return f"decoration {e}", None
        off = len(atoms)
        joins.append((p, off + next(i for i, a in enumerate(piece.atoms) if a.el == "*")))
        atoms += piece.atoms
        near += [[(j + off, order) for j, order in n] for n in piece.near]
        ring += piece.ring
    gone = set()
    for p, root in joins:
        if len(near[p]) != 1 or len(near[root]) != 1:
            return "attachment point is not bonded to exactly one atom", None
        (x, order), (y, other) = near[p][0], near[root][0]
        order = order if order != 1 else other
        order = 1 if order == AROMATIC_ORDER else order
        near[x] = [(y, order) if n[0] == p else n for n in near[x]]
        near[y] = [(x, order) if n[0] == root else n for n in near[y]]
        gone.update((p, root))
    kept = [i for i in range(len(atoms)) if i not in gone]
    index = dict(zip(kept, range(len(kept))))
    return None, Graph([atoms[i] for i in kept], [[(index[j], order) for j, order in near[i]] for i in kept],
                       [ring[i] for i in kept])


def assemble(scaffold: str, decorations: list[str]) -> tuple[str | None, list[dict], list[dict]]:
    """The molecule of :func:`join_pieces` as atom and bond records."""
    e, graph = join_pieces(scaffold, decorations)
    if e:
        return e, [], []
    atoms = [a._asdict() | {"ring": r} for a, r in zip(graph.atoms, graph.ring)]
    bonds = [{"a": i, "b": j, "order": order} for i, near in enumerate(graph.near) for j, order in near if i < j]
    return _finish(atoms, bonds, light=True)


def neutralise(graph: Graph) -> Graph:
    """Neutralise protonated amines and anions, keeping quaternary N and paired charges.

    A positive N carrying hydrogen loses one hydrogen and its charge; a
    negative O, S or N gains one and loses its charge, unless a neighbour is
    positively charged (as in nitro groups or N-oxides).
    """
    new = graph.atoms.copy()
    for i, a in enumerate(graph.atoms):
        if a.charge == 0:
            continue
        charges = [graph.atoms[j].charge for j, _ in graph.near[i]]
        h = _place(a, graph.near[i], graph.ring[i]).h
        if a.el == "N" and a.charge == 1 and h > 0 and not any(q < 0 for q in charges):
            new[i] = a._replace(charge=0, hexp=h - 1, bracket=True)
        elif a.el in ("O", "S", "N") and a.charge == -1 and not any(q > 0 for q in charges):
            new[i] = a._replace(charge=0, hexp=h + 1, bracket=True)
    return graph._replace(atoms=new)


@lru_cache(maxsize=10_000)
def _implicit_hydrogens(element: str, aromatic: bool, bond_orders: int) -> int:
    valences = DEFAULT_VALENCES.get(element, ())
    if aromatic:
        # An aromatic atom also spends one valence on the aromatic system;
        # only its lowest valence applies (pyrrole-type n keeps none).
        return max(0, valences[0] - bond_orders - 1) if valences else 0
    return next((v - bond_orders for v in valences if v >= bond_orders), 0)


def _atom_facts(atoms: list[dict], bonds: list[dict], light: bool = False) -> None:
    """Hydrogens, valence and neighbour facts that descriptors need."""
    sums, heavy = [0] * len(atoms), [0] * len(atoms)
    for b in bonds:
        x, y = b["a"], b["b"]
        order = 1 if b["order"] == AROMATIC_ORDER else b["order"]
        sums[x] += order
        sums[y] += order
        heavy[x] += atoms[y]["el"] not in ("H", "*")
        heavy[y] += atoms[x]["el"] not in ("H", "*")
    for a, bsum, near in zip(atoms, sums, heavy):
        implicit = _implicit_hydrogens(a["el"], a["arom"], bsum)
        h = a["hexp"] if a["bracket"] else implicit
        a["implicit_h"] = implicit
        a["h"] = h
        a["valence"] = bsum + h
        a["heavy_degree"] = near
    if light:
        return
    for a in atoms:
        a["triple"] = any(nb["order"] == 3 for nb in a["nbrs"])
        a["tags"] = [f"{nb['order']}{_symbol(atoms[nb['j']])}" for nb in a["nbrs"]]
    ring_bond = {(min(b["a"], b["b"]), max(b["a"], b["b"])): b["ring"] for b in bonds}
    for a in atoms:
        a["_double_onps"] = [atoms[nb["j"]]["el"] in ("O", "N", "P", "S") and nb["order"] == 2 for nb in a["nbrs"]]
    for i, a in enumerate(atoms):
        a["nbr_double_onps"] = any(any(atoms[nb["j"]]["_double_onps"]) for nb in a["nbrs"])
        acyclic = False
        for nb in a["nbrs"]:
            if nb["order"] != 1:
                continue
            other = atoms[nb["j"]]
            for nb2, d in zip(other["nbrs"], other["_double_onps"]):
                if d and not ring_bond[(min(nb["j"], nb2["j"]), max(nb["j"], nb2["j"]))]:
                    acyclic = True
        a["nbr_single_acyclic_double_onps"] = acyclic
    for a in atoms:
        del a["_double_onps"]
    for b in bonds:
        x, y = atoms[b["a"]], atoms[b["b"]]
        b["rotatable"] = (b["order"] == 1 and not b["ring"] and x["el"] not in ("H", "*")
                          and y["el"] not in ("H", "*") and x["heavy_degree"] > 1 and y["heavy_degree"] > 1
                          and not x["triple"] and not y["triple"])


def _symbol(a: dict) -> str:
    return a["el"].lower() if a["arom"] else a["el"]


def _union_find_count(n: int, edges) -> tuple[int, set]:
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    touched = set()
    for i, j in edges:
        touched.update((i, j))
        ri, rj = find(i), find(j)
        if ri != rj:
            parent[ri] = rj
    return len({find(x) for x in range(n)}), {find(x) for x in touched}


def graph_facts(atoms: list[dict], bonds: list[dict]) -> dict:
    """Whole-molecule facts: components, aromatic ring count, longest plain carbon chain."""
    n = len(atoms)
    comps, _ = _union_find_count(n, [(b["a"], b["b"]) for b in bonds])
    arom = [(b["a"], b["b"]) for b in bonds if b["order"] == AROMATIC_ORDER]
    touched = {x for e in arom for x in e}
    _, arom_roots = _union_find_count(n, arom)
    chain = [a["el"] == "C" and not a["arom"] and not a["ring"] and a["heavy_degree"] <= 2 for a in atoms]
    edges = [(b["a"], b["b"]) for b in bonds if chain[b["a"]] and chain[b["b"]]]
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, j in edges:
        parent[find(i)] = find(j)
    sizes: dict[int, int] = {}
    for i in range(n):
        if chain[i]:
            sizes[find(i)] = sizes.get(find(i), 0) + 1
    return {"components": comps, "aromatic_rings": len(arom) - len(touched) + len(arom_roots),
            "longest_chain": max(sizes.values(), default=0)}


def _bond(atoms: list[Atom], i: int, j: int, sym: str | None) -> list:
    if sym is None:
        return [i, j, AROMATIC_ORDER if atoms[i].arom and atoms[j].arom else 1, "", False]
    return [i, j, _BOND_ORDER[sym], sym if sym in "/\\" else "", False]


def _needs_bracket(a: dict, keep_stereo: bool) -> bool:
    if not a["bracket"]:
        return False
    organic = a["el"] in ORGANIC or a["el"] == "*"
    return not (organic and a["charge"] == 0 and a["iso"] == 0 and a["label"] < 0
                and (not a["chiral"] or not keep_stereo) and a["hexp"] == a.get("implicit_h", -1))


def _atom_text(a: dict, keep_stereo: bool) -> str:
    sym = a["el"].lower() if a["arom"] else a["el"]
    if not _needs_bracket(a, keep_stereo):
        return sym
    out = ["[", str(a["iso"]) if a["iso"] else "", sym]
    if keep_stereo and a["chiral"]:
        out.append(a["chiral"])
    h = a["hexp"]
    if h > 0:
        out.append("H" if h == 1 else f"H{h}")
    q = a["charge"]
    if q:
        out.append(("+" if q > 0 else "-") + (str(abs(q)) if abs(q) > 1 else ""))
    if a["label"] >= 0:
        out.append(f":{a['label']}")
    out.append("]")
    return "".join(out)


class Placed(NamedTuple):
    """What an atom's bonds make of it."""
    invariant: tuple  # equal for atoms that are alike, whatever the spelling
    text: str
    h: int
    valence: int


@lru_cache(maxsize=10_000)
def _placed(atom: Atom, bond_orders: int, degree: int, ring: bool) -> Placed:
    implicit = _implicit_hydrogens(atom.el, atom.arom, bond_orders)
    h = atom.hexp if atom.bracket else implicit
    return Placed((atom.el, atom.arom, atom.charge, h, atom.iso, degree, ring, ""),
                  _atom_text(atom._asdict() | {"implicit_h": implicit}, False), h, bond_orders + h)


def _place(atom: Atom, near: list[tuple[int, int]], ring: bool) -> Placed:
    orders = 0
    for _, order in near:
        orders += 1 if order == AROMATIC_ORDER else order
    return _placed(atom, orders, len(near), ring)


def place_atoms(graph: Graph) -> list[Placed]:
    return list(map(_place, *graph))


def _bond_text(order: int, a: dict, b: dict) -> str:
    return _BOND_TEXT[order, a["arom"] and b["arom"]]


_BOND_TEXT = {(order, both): text for order, text in ((2, "="), (3, "#"), (4, "$")) for both in (False, True)} | {
    (1, True): "-", (1, False): "", (AROMATIC_ORDER, True): "", (AROMATIC_ORDER, False): ":"}


def write(atoms: list[dict], bonds: list[dict], key: list, keep_stereo: bool = False) -> str:
    """Write atom and bond records as SMILES, see :func:`spell`. Stereo marks are dropped unless ``keep_stereo`` is set."""
    near: list[list[tuple[int, int]]] = [[] for _ in atoms]
    for b in bonds:
        near[b["a"]].append((b["b"], b["order"]))
        near[b["b"]].append((b["a"], b["order"]))
    return spell([_atom_text(a, keep_stereo) for a in atoms], [a["arom"] for a in atoms], near, key)


def spell(texts: list[str], arom: list[bool], near: list[list[tuple[int, int]]], key: list) -> str:
    """Write a graph as SMILES, visiting atoms and branches in ascending ``key`` order.

    Ties are broken by atom index. Components are written separately and
    joined by '.' in ascending text order, so their order never depends on
    the input.
    """
    n = len(texts)
    pos, last, begun = [-1] * n, [-1] * (n + 1), [False] * n
    parts = []
    left: list[int] | range = range(n)
    while left:
        start = min(left, key=key.__getitem__)
        # Depth-first preorder; an atom's parent is the atom it was reached from.
        visited: list[tuple[int, int, int]] = []
        closing: dict[int, list[tuple[int, int]]] = {}
        opening: dict[int, list[tuple[int, int]]] = {}
        stack = [(start, -1, 1)]
        while stack:
            step = stack.pop()
            v, p, _ = step
            if pos[v] >= 0:
                continue
            pos[v] = len(visited)
            visited.append(step)
            last[p] = v
            around = near[v]
            if len(around) > 2 or p < 0:  # otherwise there is one way on at most
                around = sorted(around, key=lambda x: (key[x[0]], x[0]), reverse=True)  # the first one last
            for w, order in around:
                if pos[w] < 0:
                    stack.append((w, v, order))
                elif w != p:
                    closing.setdefault(v, []).append((w, order))
                    opening.setdefault(w, []).append((v, order))
        free: list[int] = []
        next_label = 1
        labels: dict[tuple[int, int], int] = {}
        out: list[str] = []
        for v, p, order in visited:
            if p >= 0:
                # All branches of an atom but the last stand in parentheses.
                if begun[p]:
                    out.append(")")
                begun[p] = True
                if v != last[p]:
                    out.append("(")
                if order != 1 or arom[v]:
                    out.append(_BOND_TEXT[order, arom[p] and arom[v]])
            out.append(texts[v])
            if v in closing:
                for w, o in sorted(closing[v], key=lambda x: pos[x[0]]):
                    lab = labels.pop((w, v))
                    out.append(_BOND_TEXT[o, arom[v] and arom[w]] + (str(lab) if lab < 10 else f"%{lab:02d}"))
                    free.append(lab)
                    free.sort()
            if v in opening:
                for w, o in opening[v]:
                    if free:
                        lab = free.pop(0)
                    else:
                        lab = next_label
                        next_label += 1
                    labels[(v, w)] = lab
                    out.append(_BOND_TEXT[o, arom[v] and arom[w]] + (str(lab) if lab < 10 else f"%{lab:02d}"))
        parts.append("".join(out))
        left = [v for v in left if pos[v] < 0] if len(visited) < len(left) else []
    return ".".join(sorted(parts)) if len(parts) != 1 else parts[0]


def _records(value) -> list[dict]:
    return [dict(a) for a in value] if value is not None else []


def parse_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts -> the texts with the fields of their graphs; invalid texts carry ``error``.

    Graphs take far more room than texts, so they leave the worker in short
    batches, however many texts arrive together.
    """
    graph_type = to_arrow_type(GRAPH_TYPE)
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            texts = batch.column(0).slice(start, ROWS_AT_ONCE)
            rows = []
            for s in texts.to_pylist():
                e, a, b = parse(s)
                rows.append({"error": e} if e else {"atoms": a, "bonds": b, **graph_facts(a, b)})
            yield pa.RecordBatch.from_arrays([texts, *pa.array(rows, graph_type).flatten()], [batch.schema.names[0], *GRAPH_TYPE.names])


def _refine(ranks: list[int], tied: list[list[int]], nbrs: list[list[tuple[int, int]]]) -> list[list[int]]:
    """Split classes by the sorted (rank, bond order) multisets of neighbours until stable.

    An atom's rank is the number of atoms in lower classes, so a class that
    splits changes no rank outside it. ``tied`` holds the classes of several
    atoms in ascending order, and those still left are returned.
    """
    while tied:
        left, moved = [], []
        for members in tied:
            groups: dict[int | tuple, list[int]] = {}
            for i in members:
                near = nbrs[i]
                if len(near) == 1:  # atoms of one class have equally many neighbours
                    j, o = near[0]
                    label = ranks[j] * 8 + o
                elif len(near) == 2:
                    (j, o), (k, p) = near
                    x, y = ranks[j] * 8 + o, ranks[k] * 8 + p
                    label = (x, y) if x < y else (y, x)
                else:
                    label = tuple(sorted([ranks[j] * 8 + o for j, o in near]))
                if label in groups:
                    groups[label].append(i)
                else:
                    groups[label] = [i]
            if len(groups) == 1:
                left.append(members)
                continue
            rank = ranks[members[0]]
            for label in sorted(groups):
                group = groups[label]
                moved.append((group, rank))
                rank += len(group)
                if len(group) > 1:
                    left.append(group)
        if not moved:
            return tied
        for group, rank in moved:
            for i in group:
                ranks[i] = rank
        tied = left
    return tied


def canonical_ranks(atoms: list[dict], extra: list | None = None) -> list[int]:
    """Spelling-independent total order of atom records, see :func:`rank_atoms`.

    Atom-map numbers are not invariants, so point numbering never changes the
    order; ``extra`` adds a caller-supplied text per atom (for example the
    decoration plugged into an attachment point).
    """
    inv = [(a["el"], a["arom"], a["charge"], a["h"], a["iso"], len(a["nbrs"]), a["ring"],
            (extra[i] or "") if extra is not None and i < len(extra) else "")
           for i, a in enumerate(atoms)]
    return rank_atoms(inv, [[(nb["j"], nb["order"]) for nb in a["nbrs"]] for a in atoms])


def rank_atoms(invariants: list[tuple], near: list[list[tuple[int, int]]]) -> list[int]:
    """Spelling-independent total order of atoms.

    Colour refinement from atom invariants (Weisfeiler-Lehman / Morgan style),
    then individualisation: while two atoms share a rank, the first of the
    lowest tied class is given its own rank and the refinement runs again.
    """
    classes: dict[tuple, list[int]] = {}
    for i, v in enumerate(invariants):
        classes.setdefault(v, []).append(i)
    ranks, tied, rank = [0] * len(invariants), [], 0
    for v in sorted(classes):
        for i in classes[v]:
            ranks[i] = rank
        rank += len(classes[v])
        if len(classes[v]) > 1:
            tied.append(classes[v])
    tied = _refine(ranks, tied, near)
    while tied:
        others = tied[0][1:]
        for i in others:
            ranks[i] += 1
        tied = _refine(ranks, ([others] if len(others) > 1 else []) + tied[1:], near)
    return ranks


def canonical(atoms: list[dict], bonds: list[dict], extra: list | None = None) -> str:
    """Canonical SMILES."""
    return write(atoms, bonds, canonical_ranks(atoms, extra))


def canonical_text(graph: Graph) -> str:
    """Canonical SMILES."""
    placed = place_atoms(graph)
    return _spelled(graph, placed, rank_atoms([p.invariant for p in placed], graph.near))


class Spellable(NamedTuple):
    """What :func:`spell` needs of a graph beside the order of its atoms."""
    texts: list[str]
    arom: list[bool]
    near: list[list[tuple[int, int]]]


def _spellable(graph: Graph) -> Spellable:
    return Spellable([p.text for p in place_atoms(graph)], [a.arom for a in graph.atoms], graph.near)


def _spelled(graph: Graph, placed: list[Placed], key: list) -> str:
    return spell([p.text for p in placed], [a.arom for a in graph.atoms], graph.near, key)


def randomised(atoms: list[dict], bonds: list[dict], seed: str) -> str:
    """A random valid spelling, fixed by ``seed`` (string seeding is stable across processes)."""
    return write(atoms, bonds, _random_keys(len(atoms), seed))


def random_text_of(graph: Graph, seed: str) -> str:
    """A random valid spelling, fixed by ``seed``."""
    return _spelled(graph, place_atoms(graph), _random_keys(len(graph.atoms), seed))


def _random_keys(n: int, seed: str) -> list[float]:
    draw = random.Random(seed).random
    return [draw() for _ in range(n)]


@_arrow_udf(T.StringType())
def canonical_smiles(atoms: list, bonds: list, extra: list) -> list:
    """Arrow-batched canonical SMILES of parsed graphs; ``extra`` may hold per-atom texts or nulls."""
    out = []
    for a, b, x in zip(atoms, bonds, extra):
        out.append(None if a is None else canonical(_records(a), _records(b), None if x is None else list(x)))
    return out


@_arrow_udf(T.StringType())
def random_smiles(atoms: list, bonds: list, seed: list) -> list:
    """Arrow-batched random spellings; each row's ``seed`` text fixes its atom order."""
    out = []
    for a, b, s in zip(atoms, bonds, seed):
        out.append(None if a is None else randomised(_records(a), _records(b), s))
    return out


@_arrow_udf(T.StringType())
def random_of_text(smiles: list, seed: list) -> list:
    """Arrow-batched random spellings of molecules given as text; null for unreadable ones."""
    out = []
    for text, s in zip(smiles, seed):
        e, graph = read_graph(text)
        out.append(None if e else random_text_of(graph, s))
    return out


CANONICAL_TYPE = T.StructType([T.StructField("smiles", T.StringType()), T.StructField("error", T.StringType())])


def _canonical_or_error(error: str | None, graph: Graph | None) -> dict:
    return {"smiles": None, "error": error} if error else {"smiles": canonical_text(graph), "error": None}


@_arrow_udf(CANONICAL_TYPE)
def canonical_of_text(smiles: list) -> list[dict]:
    """Arrow-batched text -> canonical SMILES, with the parse error when unreadable."""
    return [_canonical_or_error(*read_graph(s)) for s in smiles]


CHECKED_TYPE = T.StructType([
    T.StructField("smiles", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("atoms", T.ArrayType(T.StructType([ATOM_TYPE[name] for name in ("el", "charge", "valence")])))])


def atom_kinds(atoms: list[dict]) -> list[dict]:
    """What is needed to find over-valent atoms, once for all atoms that are alike."""
    return [{"el": el, "charge": charge, "valence": valence}
            for el, charge, valence in dict.fromkeys((a["el"], a["charge"], a["valence"]) for a in atoms)]


@_arrow_udf(CHECKED_TYPE)
def checked_canonical(smiles: list) -> list[dict]:
    """Arrow-batched text -> canonical SMILES, with the parse error and what is needed to find over-valent atoms."""
    rows = []
    for s in smiles:
        e, graph = read_graph(s)
        if e:
            rows.append({"error": e})
            continue
        placed = place_atoms(graph)
        kinds = dict.fromkeys((a.el, a.charge, p.valence) for a, p in zip(graph.atoms, placed))
        rows.append({"smiles": _spelled(graph, placed, rank_atoms([p.invariant for p in placed], graph.near)),
                     "atoms": [{"el": el, "charge": charge, "valence": valence} for el, charge, valence in kinds]})
    return rows


@_arrow_udf(CANONICAL_TYPE)
def reassembled(scaffold: list, decorations: list) -> list[dict]:
    """Arrow-batched rebuild of each slice's molecule, written canonically."""
    rows = []
    for s, d in zip(scaffold, decorations):
        if s is None or d is None:
            rows.append({"smiles": None, "error": "missing field"})
        else:
            rows.append(_canonical_or_error(*join_pieces(s, d)))
    return rows


@_arrow_udf(CANONICAL_TYPE)
def neutralised(smiles: list) -> list[dict]:
    """Arrow-batched charge neutralisation, written canonically."""
    rows = []
    for s in smiles:
        e, graph = read_graph(s)
        rows.append(_canonical_or_error(e, None if e else neutralise(graph)))
    return rows


def _label_points(graph: Graph) -> Graph:
    labelled = graph.atoms.copy()
    for k, i in enumerate(points(graph.atoms)):
        labelled[i] = labelled[i]._replace(label=k, bracket=True, hexp=0)
    return graph._replace(atoms=labelled)


@_arrow_udf(T.StringType())
def numbered_canonical(core: list, decoration_keys: list) -> list:
    """Canonical scaffold with each point written ``[*:k]``, k its original position.

    Points are told apart by the canonical key of the decoration they carry,
    so symmetric points take a fixed order decided by their decorations.
    """
    out = []
    for c, keys in zip(core, decoration_keys):
        e, graph = read_graph(c)
        if e or keys is None:
            out.append(None)
            continue
        invariants = [p.invariant for p in place_atoms(graph)]
        for i, key in zip(points(graph.atoms), keys):
            invariants[i] = (*invariants[i][:-1], key or "")
        labelled = _label_points(graph)
        out.append(_spelled(labelled, place_atoms(labelled), rank_atoms(invariants, graph.near)))
    return out


@lru_cache(maxsize=1_000)
def _numbered_scaffold(text: str | None) -> Spellable | None:
    """A scaffold with its points numbered, ready to be written in any order; None if it can't be read."""
    e, graph = _piece(text)
    return None if e else _spellable(_label_points(graph))


@_arrow_udf(T.StringType())
def numbered_random(core: list, seed: list) -> list:
    """Random spelling of a scaffold with each point written ``[*:k]``, k its original position."""
    out = []
    for c, s in zip(core, seed):
        scaffold = _numbered_scaffold(c)
        out.append(None if scaffold is None else spell(*scaffold, _random_keys(len(scaffold.texts), s)))
    return out


# Longer decorations are not searched for a single spelling.
SHORT_DECORATION = 20


def _shape(piece: Spellable, v: int, came: int) -> tuple | None:
    """The part of a ringless piece behind atom ``v``, or None if its branches differ, so that their order shows in a text."""
    branches = {(order, _shape(piece, w, v)) for w, order in piece.near[v] if w != came}
    if len(branches) > 1 or any(shape is None for _, shape in branches):
        return None
    return piece.texts[v], len(piece.near[v]), *branches


@lru_cache(maxsize=2_000)
def _rooted_decoration(text: str | None) -> tuple[str | None, Spellable | None, int]:
    """A decoration as ``(only spelling, graph, root)``.

    Many small decorations, such as chains, have one spelling that starts at
    their point. Others have None there, and unreadable ones stay as they are.
    """
    e, graph = _decoration(text)
    if e:
        return text, None, -1
    piece = _spellable(graph)
    root = next(i for i, a in enumerate(graph.atoms) if a.el == "*")
    if len(piece.texts) > SHORT_DECORATION or any(graph.ring) or "." in text or _shape(piece, root, -1) is None:
        return None, piece, root
    return spell(*piece, [-(i == root) for i in range(len(piece.texts))]), piece, root


@_arrow_udf(T.ArrayType(T.StringType()))
def rooted_random(decorations: list, seed: list) -> list:
    """Random spellings of a row's decorations, each still starting at its attachment point."""
    out = []
    for decs, s in zip(decorations, seed):
        if decs is None:
            out.append(None)
            continue
        row = []
        for k, d in enumerate(decs):
            only, piece, root = _rooted_decoration(d)
            if only is None and piece is not None:
                key = _random_keys(len(piece.texts), f"{s}:{k}")
                key[root] = -1.0
                only = spell(*piece, key)
            row.append(only)
        out.append(row)
    return out


CANDIDATE_TYPE = T.ArrayType(T.StructType([
    T.StructField("part", T.IntegerType()),      # preorder number at which the bond's connected part starts
    T.StructField("bond", T.IntegerType()),
    T.StructField("inside", T.BooleanType()),    # decoration is the depth-first subtree [lo, hi]
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
    T.StructField("root", T.IntegerType()),      # decoration atom of the cut bond
    T.StructField("anchor", T.IntegerType()),    # scaffold atom of the cut bond
    T.StructField("decoration", T.StringType()),
]))


def _preorder(atoms: list[dict]) -> tuple[list[int], list[int], list[int]]:
    """Depth-first preorder number, last preorder number in the subtree, and parent of each atom."""
    n = len(atoms)
    pre, last, parent = [-1] * n, [-1] * n, [-1] * n
    counter = 0
    for root in range(n):
        if pre[root] >= 0:
            continue
        stack = [(root, iter(sorted(nb["j"] for nb in atoms[root]["nbrs"])))]
        pre[root] = counter
        counter += 1
        while stack:
            v, it = stack[-1]
            nxt = next((w for w in it if pre[w] < 0), None)
            if nxt is None:
                last[v] = counter - 1
                stack.pop()
                continue
            parent[nxt] = v
            pre[nxt] = counter
            counter += 1
            stack.append((nxt, iter(sorted(nb["j"] for nb in atoms[nxt]["nbrs"]))))
    return pre, last, parent


def _decoration_at(whole: Graph, keep: list[int], root: int) -> Graph:
    """The part ``keep`` of a molecule, with a ``*`` in place of what was cut off at ``root``."""
    index = dict(zip(keep, range(len(keep))))
    near = [[(index[j], order) for j, order in whole.near[i] if j in index] for i in keep]
    near[index[root]].append((len(keep), 1))
    near.append([(index[root], 1)])
    return Graph((*[whole.atoms[i] for i in keep], Atom("*", False)), tuple(map(tuple, near)), (*[whole.ring[i] for i in keep], False))


@lru_cache(maxsize=1_000)
def _rooted_canonical(graph: Graph) -> str:
    """Canonical SMILES starting at the first ``*``; many molecules have the same small decorations, which are kept."""
    placed = place_atoms(graph)
    ranks = rank_atoms([p.invariant for p in placed], graph.near)
    ranks[next(i for i, a in enumerate(graph.atoms) if a.el == "*")] = -1
    return _spelled(graph, placed, ranks)


def cut_candidates(atoms: list[dict], bonds: list[dict], cut_bonds: list[int]) -> list[dict]:
    """Both decorations each cuttable acyclic bond can give, as depth-first intervals.

    Cutting bond (u, v), with v the depth-first child, leaves the subtree of
    v (preorder numbers ``lo..hi``) on one side and the rest of the connected
    part on the other; either side may become the decoration. Decorations are
    written canonically, starting at their ``*``.
    """
    whole = Graph([Atom(*[a[f] for f in Atom._fields]) for a in atoms], [[(nb["j"], nb["order"]) for nb in a["nbrs"]] for a in atoms],
                  [a["ring"] for a in atoms])
    pre, last, parent = _preorder(atoms)
    parts = sorted((pre[i], last[i]) for i in range(len(atoms)) if parent[i] < 0)
    at = sorted(range(len(atoms)), key=pre.__getitem__)
    out = []
    for k in sorted(set(cut_bonds)):
        b = bonds[k]
        u, v = (b["a"], b["b"]) if parent[b["b"]] == b["a"] else (b["b"], b["a"])
        if parent[v] != u:
            continue
        start, end = next(p for p in parts if p[0] <= pre[v] <= p[1])
        sub = set(at[pre[v]:last[v] + 1])
        for inside, side, root, anchor in ((True, sub, v, u), (False, set(at[start:end + 1]) - sub, u, v)):
            out.append({"part": start, "bond": k, "inside": inside, "lo": pre[v], "hi": last[v], "root": root,
                        "anchor": anchor, "decoration": _rooted_canonical(_decoration_at(whole, sorted(side), root))})
    return out


_LABELS = re.compile(r"(\[[^\]]*\]|%\d\d|\d)")


class ScaffoldWriter:
    """Writes the scaffolds that one molecule leaves when sets of its bonds ``cuttable`` are cut.

    Cut at all these bonds, the molecule falls into pieces. Each is written
    once for every atom at which a text can enter it, with gaps where other
    pieces follow, and a scaffold's text is put together from these. Atoms keep
    the canonical order of the whole molecule; a point takes the place of the
    atom cut off. Other parts of the molecule, such as a counter-ion, stay
    beside the scaffold.
    """

    def __init__(self, atoms: list[dict], bonds: list[dict], cuttable: set[int]):
        self.atoms, self.bonds = atoms, bonds
        self.order = _preorder(atoms)
        self.ranks = canonical_ranks(atoms)
        self.piece = [-1] * len(atoms)
        self.members: list[list[int]] = []
        ends = {(bonds[k][x], bonds[k][y]): k for k in cuttable for x, y in ("ab", "ba")}
        for start in range(len(atoms)):
            if self.piece[start] < 0:
                self.piece[start] = len(self.members)
                self.members.append([start])
                for v in self.members[-1]:
                    for nb in atoms[v]["nbrs"]:
                        if self.piece[nb["j"]] < 0 and (v, nb["j"]) not in ends:
                            self.piece[nb["j"]] = self.piece[start]
                            self.members[-1].append(nb["j"])
        self.first = [min(m, key=self.ranks.__getitem__) for m in self.members]
        # Per piece, its cuttable bonds as (bond, atom inside, atom outside).
        self.exits: list[list[tuple[int, int, int]]] = [[] for _ in self.members]
        for (x, y), k in ends.items():
            self.exits[self.piece[x]].append((k, x, y))
        self.texts: dict[tuple[int, int], list] = {}
        self.beside: dict[int, list[str]] = {}

    def _text(self, entry: int, origin: int) -> list:
        """A piece entered at an atom from atom ``origin`` (-1: the text starts here), as texts, ring labels and exits."""
        found = self.texts.get((entry, origin))
        if found is None:
            number = self.piece[entry]
            members, exits = self.members[number], [e for e in self.exits[number] if e[2] != origin]
            index = {v: i for i, v in enumerate(members)}
            atoms = [self.atoms[v] for v in members]
            keys = [self.ranks[v] for v in members]
            keys[index[entry]] = -1
            bonds = [{"a": index[v], "b": index[nb["j"]], "order": nb["order"]} for v in members
                     for nb in self.atoms[v]["nbrs"] if v < nb["j"] and nb["j"] in index]
            for i, (_, inside, outside) in enumerate(exits):
                bonds.append({"a": index[inside], "b": len(atoms), "order": 1})
                atoms.append({"el": "*", "arom": False, "charge": 0, "hexp": 0, "iso": -1, "chiral": "", "label": i, "bracket": True})
                keys.append(self.ranks[outside])
            found = self.texts[(entry, origin)] = []
            for i, token in enumerate(_LABELS.split(write(atoms, bonds, keys))):
                if token.startswith("[-1*:"):
                    k, inside, outside = exits[int(token[5:-1])]
                    bond = _bond_text(self.bonds[k]["order"], self.atoms[inside], self.atoms[outside])
                    found.append((k, bond, outside, inside))
                elif i % 2 and token[0] != "[":
                    found.append((number, int(token.lstrip("%"))))
                elif found and isinstance(found[-1], str):
                    found[-1] += token
                elif token:
                    found.append(token)
        return found

    def write(self, cuts: list[dict]) -> str:
        """The scaffold left by cutting ``cuts`` from one connected part, with point k as ``[*:k]``."""
        if any(self.bonds[c["bond"]]["order"] != 1 for c in cuts):
            return self._write_anew(cuts)
        points = {c["bond"]: f"[*:{k}]" for k, c in enumerate(cuts)}
        start, origin, least = -1, -1, len(self.ranks)
        ahead = [(self.piece[cuts[0]["anchor"]], -1)]
        while ahead:
            number, came = ahead.pop()
            if self.ranks[self.first[number]] < least:
                start = self.first[number]
                least = self.ranks[start]
            ahead += [(self.piece[outside], k) for k, _, outside in self.exits[number] if k != came and k not in points]
        out = []
        for c in cuts:
            if self.ranks[c["root"]] < least:
                least = self.ranks[c["root"]]
                start, origin = c["anchor"], c["root"]
                out = [points[c["bond"]]]
        taken: dict[tuple[int, int], int] = {}
        rest = self._text(start, origin)[::-1]
        while rest:
            token = rest.pop()
            if isinstance(token, str):
                out.append(token)
            elif len(token) == 2:
                label = taken.pop(token, None)
                if label is None:
                    used = taken.values()
                    label = 1
                    while label in used:
                        label += 1
                    taken[token] = label
                out.append(str(label) if label < 10 else f"%{label:02d}")
            elif token[0] in points:
                out.append(points[token[0]])
            else:
                out.append(token[1])
                rest += self._text(token[2], token[3])[::-1]
        return ".".join(sorted(["".join(out), *self._beside(cuts[0]["part"])]))

    def _beside(self, part: int) -> list[str]:
        if part not in self.beside:
            pre, last, _ = self.order
            end = next(last[i] for i, p in enumerate(pre) if p == part)
            index = {v: i for i, v in enumerate(v for v, p in enumerate(pre) if not part <= p <= end)}
            bonds = [{"a": index[b["a"]], "b": index[b["b"]], "order": b["order"]} for b in self.bonds if b["a"] in index]
            self.beside[part] = write([self.atoms[v] for v in index], bonds, [self.ranks[v] for v in index]).split(".") if index else []
        return self.beside[part]

    def _write_anew(self, cuts: list[dict]) -> str | None:
        """The same from the graph, for cut double bonds, which change how their atoms are written."""
        atoms, bonds, ranks = self.atoms, self.bonds, self.ranks
        pre, last, _ = self.order
        start = cuts[0]["part"]
        end = next(last[i] for i in range(len(atoms)) if pre[i] == start)
        low, high = start, end
        for c in cuts:
            if not c["inside"]:
                low, high = max(low, c["lo"]), min(high, c["hi"])
        gone = [(c["lo"], c["hi"]) for c in cuts if c["inside"]]
        index = {}
        for i, p in enumerate(pre):
            if not start <= p <= end or low <= p <= high and not any(a <= p <= b for a, b in gone):
                index[i] = len(index)
        if any(c["anchor"] not in index for c in cuts):
            return None
        kept, key = [atoms[i] for i in index], [ranks[i] for i in index]
        joined = [{"a": index[b["a"]], "b": index[b["b"]], "order": b["order"]}
                  for b in bonds if b["a"] in index and b["b"] in index]
        for k, c in enumerate(cuts):
            anchor = index[c["anchor"]]
            if bonds[c["bond"]]["order"] != 1:  # the point's single bond changes what the atom would get unbracketed
                kept[anchor] = dict(kept[anchor], implicit_h=-1)
            joined.append({"a": anchor, "b": len(kept), "order": 1})
            kept.append({"el": "*", "arom": False, "charge": 0, "hexp": 0, "iso": 0, "chiral": "", "label": k, "bracket": True})
            key.append(ranks[c["root"]])
        return write(kept, joined, key)


@_arrow_udf(CANDIDATE_TYPE)
def candidates_udf(smiles: list, cut_bonds: list) -> list:
    """Arrow-batched candidate decorations of each molecule's cuttable bonds (molecule given as text)."""
    out = []
    for s, c in zip(smiles, cut_bonds):
        e, a, b = parse(s, light=True)
        out.append(None if e else cut_candidates(a, b, list(c)))
    return out


@_arrow_udf(T.StringType())
def scaffold_udf(smiles: list, cuts: list) -> list:
    """Arrow-batched numbered scaffold of each (molecule text, set of cuts)."""
    out = []
    for text, rows in groupby(zip(smiles, cuts), key=itemgetter(0)):  # rows of one molecule arrive together
        sets = [c for _, c in rows]
        e, a, b = parse(text, light=True)
        if e:
            out += [None] * len(sets)
        else:
            writer = ScaffoldWriter(a, b, {c["bond"] for cut in sets for c in cut})
            out += [writer.write(cut) for cut in sets]
    return out


@_arrow_udf(T.IntegerType())
def longest_chain(smiles: list) -> list:
    """Arrow-batched longest unbranched acyclic carbon chain; null for unreadable texts.

    Returns one number instead of the whole graph, so only an integer crosses
    back from Python.
    """
    out = []
    for s in smiles:
        e, a, b = parse(s, light=True)
        out.append(None if e else graph_facts(a, b)["longest_chain"])
    return out
