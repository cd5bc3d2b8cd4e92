"""Source spec for looking up an order's parcel when an incident does not reference one.

It queries the incident system by order ID. As a separate source, it has its own raw zone prefix
and landing table, so its responses are never mistaken for ingested incidents.
"""

from dataclasses import replace

from pageledger.sources.helpdesk import HELPDESK

TRACKING_LOOKUP = replace(
    HELPDESK, name="tracking_lookup", key_lists={"order_ids": "order_id"}
)
