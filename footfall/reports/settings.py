"""Settings for the standard reports: app, funnels, experiments and reporting periods."""

from footfall.operators.exposure import FROM_TAGS, Experiment

APP = "main"
# Placeholder device ids that clients send when tracking is disabled or no id is available.
PLACEHOLDER_DEVICES = ("00000000-0000-0000-0000-000000000000", "")

EDIT_FUNNEL = ("editor_open", "tool_apply", "edit_save")
SHARE_FUNNEL = (*EDIT_FUNNEL, "edit_share")
FEED_FUNNEL = ("feed_view", "editor_open", "edit_save")
PURCHASE_FUNNEL = ("paywall_view", "checkout_start", "purchase")

TOOLBAR_EXPERIMENT = Experiment("exp_toolbar")
PAYWALL_EXPERIMENT = Experiment("exp_paywall")
ONBOARDING_EXPERIMENT = Experiment("exp_onboarding")
FEED_RANK_EXPERIMENT = Experiment("exp_feed_rank", FROM_TAGS)

# All periods are inclusive and have the same end date.
LOG_START = "2023-06-01"
START = "2023-07-01"
COHORT_START = "2024-01-01"
END = "2024-03-31"

# Adoption needs a two-week observation window, so its period ends one month before END.
FEATURES = ("sign_in", "search", "tool_apply", "edit_save", "edit_share")
ADOPTION_END = "2024-02-29"
