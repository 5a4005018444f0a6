"""Event logging for table refreshes."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from lakelayers.functions.rule_names import LAYERS, dataset_name
from lakelayers.operators.events import FLOW_DEFINITION
from lakelayers.plans.lake import Lake
from lakelayers.plans.layers import LayerCheckResult
from lakelayers.plans.spec import TableSpec
from lakelayers.sources.event_log import (
    Event,
    build_quality_payload,
    stable_id,
    utc_now,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunLog:
    """Event logger for one attempt at a table refresh. All attempts and layers of a refresh share a run ID."""

    lake: Lake
    spec: TableSpec
    refresh: int
    attempt: int
    run_time: dt.datetime | None = None

    def has_logged(self, layer: str) -> bool:
        """Return whether any attempt at this refresh has logged the layer's rule counts."""
        return self.lake.outbox(layer, self.spec.name).last_step() >= self.refresh

    def skipped_lines(self, line_count: int, batch_id: int) -> None:
        """Record in the ``raw`` job's log how many malformed lines a batch skipped."""
        logger.warning("%s: %d broken lines were skipped", self.spec.name, line_count)
        payload = {
            "status": "RUNNING",
            "batch": batch_id,
            "metrics": {"num_skipped_lines": line_count},
        }
        event = Event(self._now(), "Broken lines were skipped.", payload)
        self.lake.outbox("raw", self.spec.name).put(
            stable_id(self.spec.name, self.refresh), [event]
        )

    def logged(
        self, layer: str, build: Callable[[], LayerCheckResult | None]
    ) -> LayerCheckResult | None:
        """Build a layer, then write its definition, start, quality and completion events to the outbox in one step."""
        dataset = dataset_name(layer, self.spec.name)
        outbox = self.lake.outbox(layer, self.spec.name)
        run_id = stable_id(self.spec.name, self.refresh)
        definition_events = self._definitions(layer)
        start_event = Event(self._now(), "Flow is starting.", {"status": "STARTING"})
        try:
            result = build()
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}"
            failure_event = Event(
                self._now(),
                error_message,
                {"status": "FAILED", "attempt": self.attempt},
            )
            outbox.put(run_id, [start_event, failure_event])
            raise
        if result:
            progress = {
                "status": "RUNNING",
                "metrics": {"num_output_rows": result.rows},
            }
            quality_event = Event(
                self._now(),
                "Flow has been checked.",
                progress | build_quality_payload(dataset, result.counts),
            )
            completion_event = Event(
                self._now(), "Flow has completed.", {"status": "COMPLETED"}
            )
            outbox.put(
                run_id,
                [*definition_events, start_event, quality_event, completion_event],
                step=self.refresh,
            )
            logger.info("%s holds %d rows", dataset, result.rows)
        return result

    def _definitions(self, layer: str) -> list[Event]:
        """Return the layer's flow definition events. Bronze includes ``scd1``, which the same job builds."""
        layer_event = self._definition(layer, *self.spec.layer(layer).inputs)
        return (
            [self._definition("scd1"), layer_event]
            if layer == "bronze"
            else [layer_event]
        )

    def _definition(self, layer: str, *extra_inputs: str) -> Event:
        upstream = dataset_name(LAYERS[LAYERS.index(layer) - 1], self.spec.name)
        payload = {
            "output_dataset": dataset_name(layer, self.spec.name),
            "input_datasets": [upstream, *extra_inputs],
        }
        return Event(self._now(), "Flow is defined.", payload, FLOW_DEFINITION)

    def _now(self) -> dt.datetime:
        return self.run_time or utc_now()
