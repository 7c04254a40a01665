"""Reconciliation methods that are exact after one upward and one downward pass over a tree.

Each function returns a rule for `tallytree.operators.sweep.sweep` that adds the column `name`. The
other arguments are column names or SQL expressions.

Least squares on a tree needs no matrix algebra (Hay et al., 2010). The upward pass combines each
node's forecast with the sum of its children's estimates by inverse-variance weighting, and stores
the combined variance in the `spread` column. The downward pass distributes the parent's remaining
adjustment among its children in proportion to those variances. The parent's `pull` column holds
the adjustment per unit of variance.
"""

from tallytree.operators.sweep import Rule, parent_value, children_sum

UNIT_VARIANCE = "1D"


def bottom_up(name: str, base: str = "base") -> Rule:
    """Keep leaf values unchanged and set every other node to the sum of its leaves."""
    return Rule(up={name: f"coalesce({children_sum(name)}, {base})"})


def least_squares(name: str, variance: str = UNIT_VARIANCE, base: str = "base") -> Rule:
    """Compute the coherent values that minimise the sum of (value - base)^2 / variance.

    Nodes are weighted equally by default (OLS); given a variance, more accurate nodes are adjusted
    less (WLS).
    """
    return _least_squares(
        name, f"({variance})", f"({base})", children_sum(f"_{name}_spread")
    )


def masked_least_squares(name: str, variance: str, base: str = "base") -> Rule:
    """Apply `least_squares` to nodes with positive variance; all others must have a base of 0.

    Masked nodes and their descendants get null. A node with only masked children acts as a leaf.
    """
    children_var = children_sum(f"_{name}_spread")
    rule = _least_squares(
        name,
        f"({variance})",
        f"({base})",
        f"if({children_var} > 0, {children_var}, NULL)",
    )
    masked_formulas = {
        column: f"if({variance} > 0, {expr}, NULL)"
        for column, expr in rule.down.items()
    }
    return Rule(rule.up, masked_formulas)


def reconciled_variance(
    name: str, true_variance: str, variance: str = UNIT_VARIANCE
) -> Rule:
    """Compute the error variance of `least_squares(variance)`, assuming independent base errors.

    A reconciled value combines two independent estimates: one from the node's subtree, and one from
    the rest of the tree (the parent's estimate excluding its descendants, minus the siblings').
    Each has an assumed variance (`spread`), which sets its weight, and a true variance (`noise`).
    """
    (
        subtree_var,
        subtree_true_var,
        upper_var,
        upper_true_var,
        siblings_var,
        siblings_true_var,
    ) = (
        f"_{name}_{suffix}"
        for suffix in (
            "spread",
            "noise",
            "above",
            "above_noise",
            "siblings",
            "siblings_noise",
        )
    )
    node_vars = f"({variance})", f"({true_variance})"
    children_vars = children_sum(subtree_var), children_sum(subtree_true_var)
    outside_vars = (
        f"(abs({parent_value(siblings_var)} - {subtree_var}) + {parent_value(upper_var)})",
        f"(abs({parent_value(siblings_true_var)} - {subtree_true_var}) + {parent_value(upper_true_var)})",
    )
    return Rule(
        up={
            subtree_var: _combined_variance(node_vars[0], children_vars[0]),
            subtree_true_var: _combined_true_variance(*node_vars, *children_vars),
        },
        down={
            name: _combined_true_variance(subtree_var, subtree_true_var, *outside_vars),
            siblings_var: children_vars[0],
            siblings_true_var: children_vars[1],
            upper_var: _combined_variance(node_vars[0], outside_vars[0]),
            upper_true_var: _combined_true_variance(*node_vars, *outside_vars),
        },
    )


def weight_in_root(name: str, variance: str = UNIT_VARIANCE) -> Rule:
    """Compute the weight of each node's base forecast in the root's least-squares estimate."""
    subtree_var = f"_{name}_spread"
    children_weight = f"_{name}_passed"
    node_var = f"({variance})"
    children_var = children_sum(subtree_var)
    subtree_weight = f"nvl({parent_value(children_weight)}, 1)"
    return Rule(
        up={subtree_var: _combined_variance(node_var, children_var)},
        down={
            name: f"{subtree_weight} * nvl({children_var} / ({node_var} + {children_var}), 1)",
            children_weight: f"{subtree_weight} * {node_var} / ({node_var} + {children_var})",
        },
    )


def middle_out(name: str, history: str, depth: int, base: str = "base") -> Rule:
    """Anchor on the forecasts at `depth`, aggregating upwards and disaggregating downwards.

    A node's share of an anchor forecast is its leaves' `history` divided by that of all leaves
    under the anchor. If that total is 0, the leaves get equal shares.
    """
    forecast_sum, history_sum, leaf_count = (
        f"_{name}_{suffix}" for suffix in ("summed", "sold", "leaves")
    )
    anchor = {
        column: f"if(depth = {depth}, {column}, {parent_value(f'{column}_kept')})"
        for column in (forecast_sum, history_sum, leaf_count)
    }
    share = f"coalesce(try_divide({history_sum}, {anchor[history_sum]}), {leaf_count} / {anchor[leaf_count]})"
    allocation_rule = Rule(
        up={
            forecast_sum: f"if(depth < {depth}, coalesce({children_sum(forecast_sum)}, {base}), {base})"
        },
        down={
            name: f"if(depth < {depth}, {forecast_sum}, {share} * {anchor[forecast_sum]})",
            **{f"{column}_kept": expr for column, expr in anchor.items()},
        },
    )
    return (
        bottom_up(history_sum, history) + bottom_up(leaf_count, "1D") + allocation_rule
    )


def top_down(name: str, history: str, base: str = "base") -> Rule:
    """Disaggregate each root's forecast by historical proportions."""
    return middle_out(name, history, 0, base)


def _least_squares(name: str, node_var: str, base: str, children_var: str) -> Rule:
    subtree_var, estimate, multiplier = (
        f"_{name}_{suffix}" for suffix in ("spread", "estimate", "pull")
    )
    children_estimate = children_sum(estimate)
    parent_multiplier = f"if(depth = 0, 0, {parent_value(multiplier)})"
    return Rule(
        up={
            subtree_var: _combined_variance(node_var, children_var),
            estimate: f"coalesce({base} + ({children_estimate} - {base}) * {node_var} / ({node_var} + {children_var}), {base})",
        },
        down={
            name: f"{estimate} + {subtree_var} * {parent_multiplier}",
            multiplier: f"({base} - {children_estimate} + {node_var} * {parent_multiplier}) / ({node_var} + {children_var})",
        },
    )


def _combined_variance(var: str, other_var: str) -> str:
    """Return SQL for the variance of the inverse-variance weighted mean of two estimates.

    Falls back to `var` if the other estimate is missing.
    """
    return f"coalesce({var} * {other_var} / ({var} + {other_var}), {var})"


def _combined_true_variance(
    var: str, true_var: str, other_var: str, other_true_var: str
) -> str:
    """Return SQL for the true variance of a mean weighted by the inverse assumed variances."""
    weighted = (
        f"{other_var} * {other_var} * {true_var} + {var} * {var} * {other_true_var}"
    )
    return f"coalesce(({weighted}) / ({var} + {other_var}) / ({var} + {other_var}), {true_var})"
