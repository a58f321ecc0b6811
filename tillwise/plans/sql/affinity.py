"""SQL for :mod:`tillwise.plans.affinity`."""

from tillwise.plans.sql.common import PURCHASES

_PRODUCT_PAIR_CTES = f"""
contents as (
    select *, count(*) over (partition by product_id) as baskets
    from (select distinct session_id, product_id from {PURCHASES})
    where session_id is not null and product_id is not null
), pairs as (
    select a.product_id as product_a, b.product_id as product_b, a.baskets as baskets_a, b.baskets as baskets_b,
        count(*) as pair_baskets
    from contents a join contents b on a.session_id = b.session_id and a.product_id < b.product_id
    group by 1, 2, 3, 4 having count(*) >= 2
)
"""

BOUGHT_TOGETHER = f"""
with {_PRODUCT_PAIR_CTES}
select product_a, product_b, pair_baskets, pair_baskets / baskets_a as confidence_a,
    pair_baskets / baskets_b as confidence_b,
    pair_baskets * (select count(distinct session_id) from contents) / (baskets_a * baskets_b) as lift
from pairs
"""

BOUGHT_TOGETHER_GROUPS = f"""
with recursive {_PRODUCT_PAIR_CTES}, linked as (
    select unnest([product_a, product_b]) as product_id, unnest([product_b, product_a]) as other
    from pairs where 20 * pair_baskets >= baskets_a and 20 * pair_baskets >= baskets_b
), reachable(product_id, member) as (
    select product_id, product_id from contents
    union
    select reachable.product_id, other from reachable join linked on linked.product_id = member
)
select product_id, min(member) as group_id, count(*) as group_size,
    (select count(*) from linked where linked.product_id = reachable.product_id) as links
from reachable group by 1
"""

BROWSE_RANK = """
with recursive seen as (
    select product_id, lag(product_id) over (partition by session_id order by event_timestamp, event_id) as src
    from (select distinct * from live_events)
    where event_type = 'product_view' and session_id is not null and product_id is not null
), links as (
    select src, product_id as dst, count(*) / sum(count(*)) over (partition by src) as share
    from seen where src != product_id group by 1, 2
), nodes as (
    select product_id, count(*) filter (src != product_id) as incoming_steps, count(*) over () as n
    from seen group by 1
), ranks(iteration, product_id, value) as (
    select 0, product_id, 1 / n from nodes
    union all
    select iteration + 1, nodes.product_id, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
    from nodes
    left join (
        select dst, sum(value * share) as received from ranks join links on src = product_id group by 1
    ) on dst = nodes.product_id
    join (
        select iteration, coalesce(sum(value) filter (product_id not in (select src from links)), 0) as stranded
        from ranks group by 1
    ) on iteration < 20
)
select product_id, value as browse_rank, incoming_steps from ranks join nodes using (product_id) where iteration = 20
"""
