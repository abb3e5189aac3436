"""Jobs that publish a whole load: type policy enforcement, a quality gate and live views."""

from feira.plans.publishing.gate import silver_load_gate
from feira.plans.publishing.silver import silver_typed_refresh
from feira.plans.publishing.views import catalog_live_views

__all__ = ["catalog_live_views", "silver_load_gate", "silver_typed_refresh"]
