"""Reading chosen parts of XML documents into nested columns.

``from_xml`` needs a schema of fixed depth and loses the order of differently named siblings, and ``xpath``
fails the whole job on one ill-formed document. So documents pass once through Python's XML parser, in Arrow
batches. This step only fetches values. What they mean is decided afterwards, by column expressions.

What to fetch is declared as a *shape*, which is one of:

* a path to one value, such as ``"code/@code"``, ``"title"`` or ``"."``. It takes the first child of each
  name, and ends in an attribute or else in all the text inside the element, trimmed;
* ``First(selector, shape)`` or ``Each(selector, shape)``, for the first or every element that a selector
  finds. As in XPath, ``/`` steps to the children of a name and ``//`` to any depth: ``".//entry/act"``;
* ``Only(tests, shape)``, which skips the work unless one of the tests, each a shape and a pattern, finds its pattern
  in a lower-cased value of its shape;
* a dict of shapes, which gives a struct.

Whatever is absent is null. Element names count without their namespace.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from operator import methodcaller
from typing import Any, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from wardlake.functions.text import WHITE_SPACE
from wardlake.operators.frames import on_all_cores
from wardlake.session import limit_batches

# Tasks carry this module's code with them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values leave Python as soon as so much XML has been read, since as objects they take many times their size.
_PORTION_BYTES = 2**20


class First(NamedTuple):
    """The shape of the first element that the selector finds."""

    selector: str
    shape: "Shape"


class Each(NamedTuple):
    """An array with the shape of every element that the selector finds, in document order."""

    selector: str
    shape: "Shape"


class Only(NamedTuple):
    """The shape, for an element that passes one of the tests."""

    tests: tuple[tuple[str | Each, str], ...]
    shape: "Shape"


Element = ElementTree.Element
Shape = str | First | Each | Only | Mapping[str, "Shape"]


def read_xml(rows: DataFrame, column: str, shape: Mapping[str, Shape]) -> DataFrame:
    """Replace the XML text in ``column`` by a struct of ``root_name``, ``content`` and two error texts.

    ``content`` has the given shape. ``syntax_error`` is set if the text is not well-formed, and ``failure``
    if it could not be read for another reason. Neither affects any other row.

    A worker holds a few megabytes of documents at a time, or one larger document; see ``limit_batches``.
    """
    others = [field for field in rows.schema if field.name != column]
    parsed_type = _data_type(
        {"root_name": ".", "content": shape, "syntax_error": ".", "failure": "."}
    )
    arrow_type = to_arrow_type(parsed_type)
    read = _reader(shape)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, column):
            parsed = [
                _parse(text.as_py() or b"", read) for text in batch.column(column)
            ]
            yield batch.drop_columns([column]).append_column(
                column, pa.array(parsed, arrow_type)
            )

    limit_batches(rows.sparkSession)
    # As bytes, a document that is not valid UTF-8 is ill-formed on its own and does not fail its batch.
    encoded = rows.withColumn(column, F.col(column).cast("binary"))
    schema = StructType([*others, StructField(column, parsed_type)])
    return on_all_cores(
        encoded, lambda documents: documents.mapInArrow(parse_batches, schema)
    )


def _portions(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``_PORTION_BYTES`` in ``column`` each. No document is cut."""
    for batch in batches:
        start = size = 0
        for stop, text in enumerate(batch.column(column), 1):
            size += text.as_buffer().size if text.is_valid else 0
            if size >= _PORTION_BYTES or stop == len(batch):
                yield batch[start:stop]
                start, size = stop, 0


def _parse(text: bytes, read: Callable[[Element], Any]) -> dict[str, Any]:
    try:
        root = ElementTree.fromstring(text, ElementTree.XMLParser(encoding="utf-8"))
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
        return {"root_name": root.tag, "content": read(root)}
    except ElementTree.ParseError as error:
        return {"syntax_error": str(error)}
    except (OverflowError, RecursionError, ValueError) as error:
        return {"failure": f"{type(error).__name__}: {error}"}


def _data_type(shape: Shape) -> DataType:
    match shape:
        case str():
            return StringType()
        case First() | Only():
            return _data_type(shape.shape)
        case Each():
            return ArrayType(_data_type(shape.shape))
        case _:
            return StructType(
                [StructField(name, _data_type(part)) for name, part in shape.items()]
            )


def _reader(shape: Shape) -> Callable[[Element], Any]:
    match shape:
        case str():
            return _value_reader(shape)
        case First(selector, inner):
            select, read = _selector(selector), _reader(inner)
            return lambda element: (
                read(found[0]) if (found := select(element)) else None
            )
        case Each(selector, inner):
            select, read = _selector(selector), _reader(inner)
            return lambda element: [read(found) for found in select(element)]
        case Only(tests, inner):
            checks, read = [_check(*test) for test in tests], _reader(inner)
            return lambda element: (
                read(element) if any([check(element) for check in checks]) else None
            )
        case _:
            parts = [_reader(part) for part in shape.values()]
            return lambda element: tuple([read_part(element) for read_part in parts])


def _check(shape: str | Each, pattern: str) -> Callable[[Element], object]:
    read = _reader(shape)
    search = re.compile(pattern).search
    if isinstance(shape, Each):
        return lambda element: any(
            search((value or "").lower()) for value in read(element)
        )
    return lambda element: search((read(element) or "").lower())


def _selector(selector: str) -> Callable[[Element], list[Element]]:
    """Like ``findall``, but from its single steps, which run in C and are several times faster."""
    axis, name, rest = re.fullmatch(r"\.?(/*)(\w+)(.*)", selector).groups()

    def descendants(element: Element) -> list[Element]:
        return [found for found in element.iter(name) if found is not element]

    step = descendants if axis == "//" else methodcaller("findall", name)
    if not rest:
        return step
    select_rest = _selector(rest)
    return lambda element: [
        found for between in step(element) for found in select_rest(between)
    ]


def _value_reader(path: str) -> Callable[[Element], str | None]:
    route, _, attribute = path.partition("@")
    children = [name for name in route.split("/") if name not in ("", ".")]

    def read(element: Element) -> str | None:
        for name in children:
            element = element.find(name)
            if element is None:
                return None
        return (
            element.get(attribute)
            if attribute
            else "".join(element.itertext()).strip(WHITE_SPACE)
        )

    return methodcaller("get", attribute) if attribute and not children else read
