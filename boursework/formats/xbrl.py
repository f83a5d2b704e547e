"""Flatten an XBRL document. Names keep their literal prefixes; namespaces aren't resolved."""

from collections import Counter
from collections.abc import Container
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

_CONTEXT_REF_ATTR = "contextRef"


def parse(xml: str | None) -> Element | None:
    """Parse XML and return the root element, or None if the input isn't well-formed.

    Documents with a DOCTYPE are rejected to prevent entity expansion and external entity fetches.
    """
    if xml is None:
        return None
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.StartDoctypeDeclHandler = _reject_doctype
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    return builder.close()


def extract_identifier(root: Element) -> tuple[str | None, str | None, bool] | None:
    """Return ``(text, scheme, has_attributes)`` if the first context has exactly one identifier."""
    element = root.find("context")
    for tag in ("entity", "identifier"):
        children = [] if element is None else element.findall(tag)
        if len(children) != 1:
            return None
        element = children[0]
    return _get_direct_text(element), element.get("scheme"), bool(element.keys())


def extract_facts(
    root: Element, concepts: Container[str] | None
) -> dict[str, list[tuple]]:
    """Group the root's children by tag in document order, optionally filtered to ``concepts``.

    Each occurrence is ``(pos, context_ref, has_attributes, value, children)``, and each child
    is ``(name, is_repeated, context_ref, has_attributes, value)``.
    """
    facts_by_concept: dict[str, list[tuple]] = {}
    for pos, element in enumerate(root):
        if concepts is not None and element.tag not in concepts:
            continue
        children = _extract_children(element) if len(element) else []
        occurrence = (
            pos,
            element.get(_CONTEXT_REF_ATTR),
            bool(element.keys()),
            _get_direct_text(element),
            children,
        )
        facts_by_concept.setdefault(element.tag, []).append(occurrence)
    return facts_by_concept


def dated_facts(root: Element) -> list[tuple]:
    """Return ``(pos, concept, context_ref, unit, text, start, end)`` per non-empty top-level fact.

    ``start`` and ``end`` are the raw period values of the first context matching ``context_ref``.
    """
    periods = {
        context.get("id"): _parse_period(context)
        for context in reversed(root.findall("context"))
    }
    return [
        (
            pos,
            fact.tag,
            context_ref,
            fact.get("unitRef"),
            text,
            *periods.get(context_ref, (None, None)),
        )
        for pos, fact in enumerate(root)
        if (context_ref := fact.get(_CONTEXT_REF_ATTR)) is not None
        and (text := _get_direct_text(fact))
    ]


def _parse_period(context: Element) -> tuple[str | None, str | None]:
    period = context.find("period")
    fields = (
        {}
        if period is None
        else {child.tag: _get_direct_text(child) for child in reversed(period)}
    )
    return fields.get("startDate"), fields.get("instant", fields.get("endDate"))


def _extract_children(element: Element) -> list[tuple]:
    tag_counts = Counter(child.tag for child in element)
    return [
        (
            c.tag,
            tag_counts[c.tag] > 1,
            c.get(_CONTEXT_REF_ATTR),
            bool(c.keys()),
            _get_direct_text(c),
        )
        for c in element
    ]


def _get_direct_text(element: Element) -> str | None:
    text = element.text or ""
    if len(element):
        text += "".join(child.tail or "" for child in element)
    return text.strip() or None


def _reject_doctype(*_declaration: object) -> None:
    raise expat.ExpatError("documents with a DOCTYPE are not accepted")
